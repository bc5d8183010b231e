"""Schemas for the six catalog tables: columns, length limits, keys and staging file names."""

from __future__ import annotations

from dataclasses import dataclass

MAX_ASIN_LENGTH = 20
MAX_TITLE_LENGTH = 500
MAX_GROUP_LENGTH = 300
MAX_CATEGORY_NAME_LENGTH = 100
MAX_CUSTOMER_ID_LENGTH = 14
MAX_REVIEW_CUSTOMER_LENGTH = 20


@dataclass(frozen=True)
class Field:
    """A column definition. If ``required``, an empty value in text input is invalid."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Table:
    """A catalog table definition.

    ``fields`` are read from the input; ``serial`` names a surrogate key generated on load.
    """

    name: str
    csv_name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    serial: str | None = None

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return [self.serial, *self.field_names] if self.serial else self.field_names

    @property
    def staging_ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def ddl(self) -> str:
        return (
            f"{self.serial} BIGINT, {self.staging_ddl}"
            if self.serial
            else self.staging_ddl
        )


PRODUCT = Table(
    "product",
    "Product.csv",
    (
        Field("id_product", "BIGINT"),
        Field("asin", "STRING", MAX_ASIN_LENGTH),
        Field("title", "STRING", MAX_TITLE_LENGTH),
        Field("prod_group", "STRING", MAX_GROUP_LENGTH),
        Field("total_review", "INT"),
        Field("salesrank", "INT"),
        Field("avg_rating", "DOUBLE"),
    ),
    primary_key=("id_product",),
    unique=("asin",),
)

CATEGORIES = Table(
    "categories",
    "Categories.csv",
    (
        Field("id_category", "BIGINT"),
        Field("category_name", "STRING", MAX_CATEGORY_NAME_LENGTH),
        Field("id_category_father", "BIGINT"),
    ),
    primary_key=("id_category",),
    foreign_keys=(ForeignKey("id_category_father", "categories", "id_category"),),
)

CUSTOMER = Table(
    "customer",
    "Customers.csv",
    (Field("id_customer", "STRING", MAX_CUSTOMER_ID_LENGTH),),
    primary_key=("id_customer",),
)

PRODUCT_CATEGORIES = Table(
    "product_categories",
    "Product_categories.csv",
    (Field("id_product", "BIGINT"), Field("id_category_son", "BIGINT")),
    primary_key=("id_product", "id_category_son"),
    foreign_keys=(
        ForeignKey("id_product", "product", "id_product"),
        ForeignKey("id_category_son", "categories", "id_category"),
    ),
)

PRODUCT_SIMILAR = Table(
    "product_similar",
    "Product_similar.csv",
    (Field("id_product", "BIGINT"), Field("asin_similar", "STRING", MAX_ASIN_LENGTH)),
    primary_key=("id_product", "asin_similar"),
    foreign_keys=(
        ForeignKey("id_product", "product", "id_product"),
        ForeignKey("asin_similar", "product", "asin"),
    ),
)

REVIEW = Table(
    "review",
    "Review.csv",
    (
        Field("id_product", "BIGINT"),
        Field("data_review", "DATE"),
        Field("customer", "STRING", MAX_REVIEW_CUSTOMER_LENGTH),
        Field("rating", "INT"),
        Field("votes", "INT"),
        Field("helpful", "INT"),
    ),
    foreign_keys=(
        ForeignKey("id_product", "product", "id_product"),
        ForeignKey("customer", "customer", "id_customer"),
    ),
    serial="id_review",
)

PARENT_TABLES = (PRODUCT, CATEGORIES, CUSTOMER)
CHILD_TABLES = (PRODUCT_CATEGORIES, PRODUCT_SIMILAR, REVIEW)
TABLES = PARENT_TABLES + CHILD_TABLES
