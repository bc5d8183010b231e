"""Parse ``(file_no, line_no, line_text)`` rows into records, category paths and reviews.

Parsing never collects a whole record into one row or task. Each line is tagged with its record and
then parsed independently, so a record with millions of reviews is distributed like any other
input. Dump order is ``file_no``, then ``line_no``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfmark.functions import dump as grammar
from shelfmark.functions.sql import PRECEDING_ROWS_FRAME, CUMULATIVE_FRAME, exprs
from shelfmark.functions.text import try_parse, split_tokens, trim_whitespace
from shelfmark.operators.constraints import cast_and_validate
from shelfmark.operators.ordering import line_chunk_sql, number_in_line_order
from shelfmark.schemas import (
    MAX_ASIN_LENGTH,
    MAX_CUSTOMER_ID_LENGTH,
    MAX_GROUP_LENGTH,
    MAX_TITLE_LENGTH,
    Field,
)
from shelfmark.scratch import checkpoint, save

DUMP_ORDER = "file_no, line_no"
RECORD_KEY = ("file_no", "record_no")
HAS_ID = "id_product IS NOT NULL"

# A line's position and the record it belongs to. Every parsed DataFrame has these columns.
POSITION_COLUMNS = ("file_no", "line_no", "record_no", "id_product")

# Maps each product field to the kind of line it is extracted from.
PRODUCT_FIELDS = {
    Field("id_product", "BIGINT", required=True): "id",
    Field("asin", "STRING", MAX_ASIN_LENGTH): "asin",
    Field("title", "STRING", MAX_TITLE_LENGTH): "title",
    Field("prod_group", "STRING", MAX_GROUP_LENGTH): "group",
    Field("total_review", "INT", required=True): "summary",
    Field("salesrank", "INT"): "salesrank",
    Field("avg_rating", "DOUBLE", required=True): "summary",
}

# Maps each review field to its one-based token position in a review line.
REVIEW_FIELDS = {
    Field("data_review", "DATE", required=True): 1,
    Field("customer", "STRING", MAX_CUSTOMER_ID_LENGTH, required=True): 3,
    Field("rating", "INT", required=True): 5,
    Field("votes", "INT", required=True): 7,
    Field("helpful", "INT", required=True): 9,
}

_RECORD_ID = try_parse(grammar.extract_short_value("text"), "BIGINT")


@dataclass(frozen=True)
class ParsedDump:
    """The outputs of ``parse_attributes``, ``extract_path_lines`` and ``parse_review_lines``."""

    records: DataFrame
    paths: DataFrame
    reviews: DataFrame

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> ParsedDump:
        """Return a new dump with ``transform``, such as a filter, applied to each DataFrame."""
        return ParsedDump(
            transform(self.records), transform(self.paths), transform(self.reviews)
        )


def parse_dump(
    lines: DataFrame, with_paths: bool = True, scratch: str | None = None
) -> ParsedDump:
    """Parse a dump in one shuffle and materialize the result, for jobs with multiple outputs.

    The result is partitioned by line type, so each output reads only the partitions it needs. It
    is written to ``scratch`` if given.
    """
    kinds = [*grammar.ATTRIBUTE_KINDS, "review", *(["path"] if with_paths else [])]
    partition_sql = "IF(kind IN ('path', 'review'), kind, 'attribute') AS part"
    typed_lines = _with_review_fields(scan_records(lines, kinds)).selectExpr(
        "*", partition_sql
    )
    parsed = save(typed_lines, scratch, partition_by=["part"])
    return ParsedDump(
        records=checkpoint(_aggregate_attributes(parsed.filter("part = 'attribute'"))),
        paths=parsed.filter("part = 'path'").selectExpr(*POSITION_COLUMNS, "text"),
        reviews=parsed.filter("part = 'review'").drop("kind", "text", "part"),
    )


def scan_records(lines: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """Return the position columns, kind and trimmed text of each non-empty line within a record.

    If ``kinds`` is given, only lines of those kinds are returned. ``record_no`` is one-based per
    file, and ``id_product`` is null if it cannot be parsed. ``Id:`` values are forward-filled
    within each chunk of a file, and carried across chunks using one summary row per chunk.
    """
    candidates, line_filter = lines, "text != ''"
    if kinds is not None:
        candidates = lines.filter(grammar.may_match_kinds("line_text", {"id", *kinds}))
        line_filter = f"kind IN ({', '.join(map(repr, kinds))})"
    chunk_sql = line_chunk_sql(lines.sparkSession)
    running_window = (
        f"OVER (PARTITION BY file_no, chunk ORDER BY line_no {CUMULATIVE_FRAME})"
    )
    # Wrap the id in a struct so that an unparseable (null) id still replaces the previous one.
    return (
        candidates.selectExpr(
            "file_no", "line_no", chunk_sql, f"{trim_whitespace('line_text')} AS text"
        )
        .selectExpr("*", f"{grammar.classify_line('text')} AS kind")
        .selectExpr(
            "*",
            f"count_if(kind = 'id') {running_window} AS records_here",
            f"last(IF(kind = 'id', struct({_RECORD_ID} AS id), NULL), true) {running_window} AS opened",
        )
        .filter(line_filter)
        .join(_compute_chunk_offsets(lines, chunk_sql), ["file_no", "chunk"], "left")
        .filter("opened IS NOT NULL OR opened_before IS NOT NULL")
        .selectExpr(
            "file_no",
            "line_no",
            "records_before + records_here AS record_no",
            "coalesce(opened, opened_before).id AS id_product",
            "kind",
            "text",
        )
    )


def parse_attributes(
    lines: DataFrame, kinds: Sequence[str] = grammar.ATTRIBUTE_KINDS
) -> DataFrame:
    """Return one row per record, positioned at its ``Id:`` line. Only ``kinds`` are parsed.

    Each row has the product fields and their ``faults``, the declared counts, the ``similar`` ASIN
    array, and a ``<kind>_line`` column with the last line number of each kind.
    """
    return _aggregate_attributes(scan_records(lines, ["id", *kinds]))


def parse_counted_attributes(lines: DataFrame) -> DataFrame:
    """Like ``parse_attributes``, but also count each record's ``paths`` and ``reviews``."""
    record_lines = scan_records(lines, [*grammar.ATTRIBUTE_KINDS, "path", "review"])
    text_sql = "IF(kind IN ('path', 'review'), NULL, text) AS text"
    return _aggregate_attributes(
        record_lines.selectExpr(*POSITION_COLUMNS, "kind", text_sql),
        counted=["path", "review"],
    )


def extract_path_lines(lines: DataFrame) -> DataFrame:
    """Return one row per category path, with its position columns and ``text``."""
    return scan_records(lines, ["path"]).drop("kind")


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Return one row per review line: position columns, five typed fields and their ``faults``."""
    return _with_review_fields(scan_records(lines, ["review"])).drop("kind", "text")


def limit_records(lines: DataFrame, n: int) -> DataFrame:
    """Keep lines up to the end of the dump's ``n``-th record, so the rest is never parsed."""
    record_starts = lines.filter(_is_record_start("line_text")).select(
        "file_no", "line_no"
    )
    numbered = number_in_line_order(record_starts, "file_no", "nth")
    cutoff = numbered.filter(f"nth = {n + 1:d}").drop("nth").first()
    if cutoff is None:
        return lines
    file_no, line_no = cutoff
    return lines.filter(
        f"file_no < {file_no} OR (file_no = {file_no} AND line_no < {line_no})"
    )


def _is_record_start(line: str) -> str:
    prefix = grammar.LINE_PREFIXES["id"]
    return f"{grammar.may_match_kinds(line, ['id'])} AND startswith({trim_whitespace(line)}, '{prefix}')"


def _compute_chunk_offsets(lines: DataFrame, chunk_sql: str) -> DataFrame:
    """For each chunk, return the number of earlier records in the file and the last one's id."""
    preceding_window = (
        f"OVER (PARTITION BY file_no ORDER BY chunk {PRECEDING_ROWS_FRAME})"
    )
    id_line_sql = f"CASE WHEN {_is_record_start('line_text')} THEN {trim_whitespace('line_text')} END AS text"
    last_id_sql = f"max_by({_RECORD_ID}, IF(text IS NULL, NULL, line_no)) AS id"
    return (
        lines.selectExpr("file_no", "line_no", chunk_sql, id_line_sql)
        .groupBy("file_no", "chunk")
        .agg(*exprs("count(text) AS records", last_id_sql))
        .selectExpr(
            "file_no",
            "chunk",
            f"coalesce(sum(records) {preceding_window}, 0) AS records_before",
            f"last(IF(records > 0, struct(id), NULL), true) {preceding_window} AS opened_before",
        )
    )


def _aggregate_attributes(
    attribute_lines: DataFrame, counted: Sequence[str] = ()
) -> DataFrame:
    kinds = grammar.ATTRIBUTE_KINDS
    last_lines = attribute_lines.groupBy(*RECORD_KEY).agg(
        *exprs(
            *(
                f"max(IF(kind = '{kind}', line_no, NULL)) AS {kind}_line"
                for kind in kinds
            ),
            *(
                f"max_by(text, IF(kind = '{kind}', line_no, NULL)) AS {kind}_text"
                for kind in kinds
            ),
            *(f"count_if(kind = '{kind}') AS {kind}s" for kind in counted),
        )
    )
    raw_fields = last_lines.selectExpr(
        "*",
        f"{split_tokens('summary_text')} AS summary",
        f"{split_tokens(grammar.extract_short_value('similar_text'))} AS listed",
    ).selectExpr(
        *RECORD_KEY,
        "id_line AS line_no",
        *(f"{kind}_line" for kind in kinds),
        *(f"{kind}s" for kind in counted),
        f"{grammar.extract_short_value('id_text')} AS raw_id_product",
        f"{grammar.extract_short_value('asin_text')} AS raw_asin",
        f"{grammar.extract_full_value('title_text')} AS raw_title",
        f"{grammar.extract_short_value('group_text')} AS raw_prod_group",
        f"{grammar.extract_short_value('salesrank_text')} AS raw_salesrank",
        f"{_token_at('summary', 3)} AS raw_total_review",
        f"{_token_at('summary', 8)} AS raw_avg_rating",
        f"{try_parse(_token_at('summary', 5), 'INT')} AS declared_downloaded",
        f"{try_parse(grammar.extract_short_value('categories_text'), 'INT')} AS declared_categories",
        f"{try_parse(_token_at('listed', 1), 'INT')} AS declared_similar",
        "coalesce(slice(listed, 2, array_size(listed)), array()) AS similar",
    )
    return cast_and_validate(raw_fields, list(PRODUCT_FIELDS)).drop("readable")


def _with_review_fields(record_lines: DataFrame) -> DataFrame:
    """Parse review lines into typed fields. Other lines keep their text and get null fields."""
    base_columns = (
        *POSITION_COLUMNS,
        "kind",
        "IF(kind = 'review', NULL, text) AS text",
    )
    tokens_sql = f"IF(kind = 'review', {split_tokens('text')}, NULL) AS words"
    raw_columns = (
        f"{_token_at('words', n)} AS raw_{field.name}"
        for field, n in REVIEW_FIELDS.items()
    )
    raw_fields = record_lines.selectExpr("*", tokens_sql).selectExpr(
        *base_columns, *raw_columns
    )
    return cast_and_validate(raw_fields, list(REVIEW_FIELDS)).drop("readable")


def _token_at(tokens: str, n: int) -> str:
    """Return the ``n``-th token (one-based): empty if out of range, null if the line is missing."""
    return f"IF(array_size({tokens}) < {n}, '', get({tokens}, {n - 1}))"
