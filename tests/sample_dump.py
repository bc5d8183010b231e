"""A synthetic four-record dump and the tables expected from loading it."""

from datetime import date

SAMPLE_DUMP = """\
# Invented sample
Total items: 4

Id:   0
ASIN: 0000000000
  discontinued product

Id:   1
ASIN: 0000000011
  title: Rivers: A "Field" Guide, Vol. 1
  group: Book
  salesrank: 396
  similar: 3  B000000022  0000000000  ZZZZZZZZZZ
  categories: 2
   |Books[10]|Subjects[11]|Nature[12]
   |Books[10]|Subjects[11]|Travel[13]|Maps [Folded][14]
  reviews: total: 3  downloaded: 3  avg rating: 4.5
    2000-7-28  cutomer: AAAAAAAAAAAAA1  rating: 5  votes:  10  helpful:   9
    2003-12-14  cutomer:  AAAAAAAAAAAA2  rating: 4  votes:   6  helpful:   5
    2003-12-14  cutomer:  AAAAAAAAAAAA2  rating: 4  votes:   6  helpful:   5

Id:   2
ASIN: B000000022
  title: The Id: Night Songs
  group: Music
  salesrank: -1
  similar: 3  0000000011  0000000011  B000000022
  categories: 1
   |[20]|Broken|Styles[21]
  reviews: total: 5  downloaded: 1  avg rating: 3
    2001-1-2  cutomer: AAAAAAAAAAAAA1  rating: 3  votes:   0  helpful:   0

Id:   3
ASIN: B000000033
  title:
  group: DVD
  salesrank: 0
  similar: 0
  categories: 0
  reviews: total: 0  downloaded: 0  avg rating: 0
"""

SAMPLE_TABLES = {
    "product": [
        (0, "0000000000", None, None, None, None, None),
        (1, "0000000011", 'Rivers: A "Field" Guide, Vol. 1', "Book", 3, 396, 4.5),
        (2, "B000000022", "The Id: Night Songs", "Music", 5, -1, 3.0),
        (3, "B000000033", None, "DVD", 0, 0, 0.0),
    ],
    "categories": [
        (10, "Books", None),
        (11, "Subjects", 10),
        (12, "Nature", 11),
        (13, "Travel", 11),
        (14, "Maps", 13),
        (20, None, None),
        (21, "Styles", 20),
    ],
    "customer": [("AAAAAAAAAAAA2",), ("AAAAAAAAAAAAA1",)],
    "product_categories": [
        (1, 10),
        (1, 11),
        (1, 12),
        (1, 13),
        (1, 14),
        (2, 20),
        (2, 21),
    ],
    "product_similar": [
        (1, "0000000000"),
        (1, "B000000022"),
        (2, "0000000011"),
        (2, "B000000022"),
    ],
    "review": [
        (1, 1, date(2000, 7, 28), "AAAAAAAAAAAAA1", 5, 10, 9),
        (2, 1, date(2003, 12, 14), "AAAAAAAAAAAA2", 4, 6, 5),
        (3, 1, date(2003, 12, 14), "AAAAAAAAAAAA2", 4, 6, 5),
        (4, 2, date(2001, 1, 2), "AAAAAAAAAAAAA1", 3, 0, 0),
    ],
}


def record(id_product, asin, *customers: str) -> str:
    """Build a minimal dump record with one review for each of ``customers``."""
    reviews = (
        f"  2020-1-1  cutomer: {name}  rating: 5  votes: 0  helpful: 0\n"
        for name in customers
    )
    return f"Id: {id_product}\nASIN: {asin}\n{''.join(reviews)}"
