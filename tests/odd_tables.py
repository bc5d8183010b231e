"""A small catalog of edge-case rows. All data is synthetic and intentionally corrupted."""

import random
from datetime import date, timedelta

NO_BREAK_SPACE = chr(0xA0)
IDEOGRAPHIC_SPACE = chr(0x3000)
LINE_SEPARATOR = chr(0x2028)
MAX_BIGINT = 2**63 - 1

DUMP_FILES = {
    2: [
        "# header",
        "  title: belongs to no record",
        "2001-1-1 cutomer: NOBODY rating: 1 votes: 1 helpful: 1",
        "Id:   7\r",
        "ASIN: 0473951586: cut here\r",
        "  title: overridden " + "x" * 600,
        f'\ttitle:{NO_BREAK_SPACE} A "helpful" cutomer: Id: 5, \\ or  not{IDEOGRAPHIC_SPACE}',
        "  group: A:B",
        "  salesrank: +0012",
        "  similar: 9  LATER   0473951586 LATER NOWHERE: CUT",
        "  categories: 2: x",
        "   |Root[1]| Maps [Folded][ 14 ]]||no id|[20]|33|",
        "   |",
        "   |Root[1]|" + "n" * 101 + "[40]|Below[41]|" + "m" * 100 + "[42]",
        "   |a helpful cutomer[50]|Huge[99999999999999999999]|Minus[-51]",
        "  reviews: total: 3   downloaded: x avg rating: 4.50",
        "    2000-7-8  cutomer:  C1  rating: 5  votes:  10  helpful:   9",
        "    2000-07-08  cutomer:  C1  rating: 5  votes:  11  helpful:   9 more words",
        "    2001-2-30  cutomer: ABCDEFGHIJKLMNO  rating: 1.0  votes: 2147483648  helpful:",
        "    2000  cutomer: C2  rating: ٣  votes: 4\t  helpful: 0",
        "    1500-2-28  cutomer: 🎵🎵🎵🎵🎵🎵🎵🎵🎵🎵🎵🎵🎵🎵  rating: -3  votes: 0  helpful: 0",
        "    2000-1-1  customer: C3  rating: 5  votes: 0  helpful: 0",
        "helpfulcutomer",
        "id: 8",
        "",
        f"{NO_BREAK_SPACE}Id: x",
        "ASIN: BADID",
        "  similar: 1  0473951586",
        "   |Lost[60]",
        "    2002-1-1  cutomer: C4  rating: 5  votes: 0  helpful: 0",
        "Id:",
        "\tId: 7:9",
        "ASIN: SECOND",
        "  title: crawled twice",
        "  similar: x  SECOND",
        "   |Renamed[14]|Root[1]",
        '    2003-1-1  cutomer: "C,5"  rating: 2  votes: 0  helpful: 0',
    ],
    3: ["# a file without records", ""],
    10: [
        "    2004-1-1  cutomer: HEADER  rating: 2  votes: 0  helpful: 0",
        "Id: 900",
        "ASIN: 0473951586",
        "    2004-1-1  cutomer: C6  rating: 2  votes: 0  helpful: 0",
        "Id: 900",
        "ASIN: FREE",
        "    2004-1-2  cutomer: C6  rating: 2  votes: 0  helpful: 0",
        "Id: 901",
        "  salesrank: 1e3",
        "    2004-1-3  cutomer: C6  rating: 2  votes: 0  helpful: 0",
        "Id: 901",
        "  salesrank: many",
        "  salesrank:",
        "  title:",
        "Id: 902",
        "  reviews: total: 1",
        "Id: 903",
        "ASIN: " + "A" * 21,
        "  group: " + "g" * 301,
        "  reviews: total: x  downloaded: 0  avg rating: 4.",
        "Id: 904",
        "  similar:",
    ],
    11: [
        f"Id: {MAX_BIGINT}",
        "ASIN: LATER",
        f"  title: one{LINE_SEPARATOR}line",
        "  similar: 2  0473951586  FREE",
        "   |Root[1]|Clean[70]",
        "  reviews: total: 2  downloaded: 2  avg rating: 0.00000001",
        "    2005-1-1  cutomer: C1  rating: 2  votes: 0  helpful: 0",
        "    2005-1-1  cutomer: C1  rating: 2  votes: 0  helpful: 0",
        "Id: -4",
        "  discontinued product",
        "Id: -4",
    ],
}

CSV_FILES = {
    (1, "Product.csv"): [
        '1,A1,"Rivers, ""wild"" \\ ones",Book,3,-1,4.5',
        " 01 ,A9,rival,,,,",
        '2,A1, NULL ,"",,,123456789012345678901234567890',
        "3,A3," + "t" * 501 + ",,,,",
        '3,"A3","""",,,,',
        ",A1,no key,,,,",
        "4,,,,,,",
        "5,,,,,,",
        "6,A6,bad,, ,2147483648,.5",
        '7,A7,12" vinyl,,,,',
        '8,A8,"cut, short',
        '9,A9,"after" quote,,,,',
        "10,A10,,,,,,",
        "",
        '11,A11,"' + '""' * 3000 + '",,,,',
    ],
    (1, "Categories.csv"): [
        "3,Leaf,2",
        "2,,1",
        "1,Root,",
        "1,Rival,99",
        "4,Orphan,99",
        *(f"{n},Chain,{n - 1}" for n in range(5, 15)),
        "20,Loop,21",
        "21,Loop,20",
        "22,Self,22",
        "23,Under a loop,20",
        "24," + "n" * 101 + ",",
        "25,Under a long name,+024",
    ],
    (1, "Customers.csv"): [
        "C1",
        "C1",
        "c1",
        "",
        '""',
        " ",
        "ABCDEFGHIJKLMNO",
        "a,b",
        "#C2",
    ],
    (1, "Other.csv"): ["ignored"],
    (10, "Product_categories.csv"): [
        "1,3",
        "1,03",
        "1,14",
        "2,1",
        "77,99",
        "1,",
        "x,y",
        "4,23",
    ],
    (10, "Product_similar.csv"): [
        "1,A1",
        "1,A1",
        "1,A3",
        "1,A9",
        "4,a1",
        ",",
        "1," + "A" * 21,
    ],
    (10, "Review.csv"): ["1,2000-7-8,C1,5,1,1", "4, 2001-01-02 ,#C2,,,"],
    (2, "Review.csv"): [
        "1,2000-7-8,C1,5,1,1",
        ",,,,,",
        "2,2000-1-1,C1,5,1,1",
        "1,2000-1-1,ABCDEFGHIJKLMNO,5,1,1",
        "1,2001-2-30," + "C" * 21 + ",x,1,1",
        "1,2000-1-1,C1 ,10,-1,1",
    ],
}


def dump_lines() -> list[tuple]:
    """Return dump rows with sparse line numbers, so nearly every record spans multiple chunks."""
    return [
        (file_no, 7_000 * index + 1, text)
        for file_no, lines in DUMP_FILES.items()
        for index, text in enumerate(lines)
    ]


def csv_lines() -> list[tuple]:
    return [
        (batch_no, file_name, 3 * index, text)
        for (batch_no, file_name), lines in CSV_FILES.items()
        for index, text in enumerate(lines)
    ]


def build_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Build shuffled tables from small value pools, so nulls, ties and duplicates are common."""
    rng = random.Random(seed)
    choice = rng.choice
    product_ids = [-MAX_BIGINT - 1, -4, *range(28), MAX_BIGINT]
    asins = [None, "0473951586", "473951586", "", *(f"A{n}" for n in range(24))]
    titles = [
        None,
        "",
        " padded ",
        'a "b", \\',
        '"',
        "two\nlines\r\nand\rmore",
        "NULL",
        "é🎵",
        "#",
    ]
    groups = [None, "Book", "Book", "book", "Ｚ", "🎵"]
    customers = [
        None,
        "",
        " ",
        "c1",
        "ABCDEFGHIJKLMNO",
        *["GUEST"] * 6,
        *(f"C{n}" for n in range(12)),
    ]
    review_dates = [
        None,
        *(
            date(2023, 12, 30) + timedelta(n)
            for n in (-400, -29, -28, 0, 0, 1, 2, 5, 19)
        ),
    ]

    def make_product(id_product):
        sales_rank = choice([None, -1, 0, 100, 101, 101, 500, 900])
        avg_rating = choice([None, 3.0, 4.5, 1e-7, 1e21])
        return (
            id_product,
            choice(asins),
            choice(titles),
            choice(groups),
            choice([None, 0, 9]),
            sales_rank,
            avg_rating,
        )

    def make_review():
        id_product = choice([None, 999, *[7] * 12, *product_ids[:24]])
        votes = choice([None, -1, 0, 4])
        helpful = choice([None, -2, 3, 2**31 - 1])
        return (
            id_product,
            choice(review_dates),
            choice(customers),
            choice([None, 0, 1, 4, 5, 5, 10]),
            votes,
            helpful,
        )

    reviews = [make_review() for _ in range(300)]
    reviews += rng.choices(reviews, k=40)
    reviews += [
        (edition_id, *row[1:])
        for row in reviews
        if row[0] == 7
        for edition_id in (25, 26)
    ]
    staged_reviews = [make_review() for _ in range(100)] + rng.choices(reviews, k=30)
    staged_reviews += rng.choices(staged_reviews, k=20)
    staged_products = [make_product(choice([1, 2, *range(40, 60)])) for _ in range(50)]
    staged_products += [
        (70, "NEW"),
        (71, "NEW"),
        (71, "FREE"),
        *rng.choices(staged_products, k=10),
    ]
    categories = [
        (1, "Root", None),
        *((n, choice([None, "", "General"]), n - 1) for n in range(2, 12)),
        *[
            (20, "Loop", 21),
            (21, "Loop", 22),
            (22, "Loop", 20),
            (23, "Under", 22),
            (24, "Self", 24),
        ],
        *[(30, "Orphan", 99), (31, "Under", 30)],
    ]
    staged_categories = [
        *[
            (None, "No id", 1),
            (1, "Renamed", 99),
            (41, "Early", 40),
            (40, "n" * 101, None),
        ],
        *[
            (40, None, 30),
            (50, "Lost", 98),
            (50, "Rival", 1),
            (60, "Loop", 61),
            (61, "Loop", 60),
        ],
        *((n, "Chain", n - 1) for n in range(58, 50, -1)),
    ]
    similar_pairs = [
        (choice([999, *product_ids]), choice(asins[1:])) for _ in range(80)
    ]

    def add_row_ids(rows):
        return [(10**15 * index - 5, *row) for index, row in enumerate(rows)]

    tables = {
        "dump_lines": dump_lines(),
        "csv_lines": csv_lines(),
        "staged_product": add_row_ids(staged_products),
        "staged_categories": add_row_ids(staged_categories),
        "staged_review": add_row_ids(staged_reviews),
        "product": [*map(make_product, product_ids), (30, "0473951586", "Looked up")],
        "categories": categories,
        "product_categories": [
            (choice([999, *product_ids]), rng.randrange(33)) for _ in range(150)
        ],
        "product_similar": similar_pairs + similar_pairs[::9],
        "customer": [
            (name,) for name in ("", " ", "GUEST", "IDLE", "c1", "C1", "C2", "C3")
        ],
        "review": add_row_ids(reviews),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
