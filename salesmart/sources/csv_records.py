"""Parse CSV records (``record_no``, ``source_name``, ``record_text``) into typed columns.

Fields are comma-separated. A field that starts with a quote extends to its closing quote and may
contain commas, line breaks and doubled quotes; elsewhere a quote is a literal character. Spark's
CSV parser silently repairs malformed quoting, so fields are split with regexes that can detect it.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.landing import Sources
from salesmart.sources.layouts import LAYOUTS, Field, SourceLayout
from salesmart.storage.store import Draft, Snapshot, Store, Table

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long input.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!")[^,]*+)'
_VALID_RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"

REJECTED_RECORDS = Table(
    "rejected_records",
    {
        "record_no": "bigint",
        "source_name": "string",
        "reason": "string",
        "field_name": "string",
        "record_text": "string",
    },
)
_ACCEPTED_PREFIX = "csv_"


def accepted_table(layout: SourceLayout) -> Table:
    """Return the table definition for a source's accepted records."""
    return Table(
        _ACCEPTED_PREFIX + layout.name, {"record_no": "bigint", **layout.columns}
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if its quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({FIELD_PATTERN}),")
    )
    return F.when(record.rlike(_VALID_RECORD_PATTERN), fields)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Return null if its quoting is malformed.

    Most records contain no quotes and only need a plain split.
    """
    unquoted = F.transform(split_raw_fields(record), _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def _cast_field_sql(field: Field, index: int) -> str:
    """Build SQL that casts a field, yielding null if it is malformed or empty with no default."""
    raw, fmt = f"get(fields, {index})", field.format
    default = "null" if field.default is None else repr(field.default)
    text = f"if({raw} != '', {raw}, {default})"
    if fmt.pattern is None:
        return text
    return rf"if({text} rlike r'\A{fmt.pattern}\z', try_cast({text} as {fmt.sql_type}), null)"


def _values(layouts: Sequence[SourceLayout]) -> list[str]:
    """Build a typed SQL expression per field, yielding null for sources without that field."""
    cases = defaultdict(str)
    for layout in layouts:
        for index, field in enumerate(layout.fields):
            cases[
                field.name
            ] += f" when '{layout.name}' then {_cast_field_sql(field, index)}"
    return [
        f"case source_name {when_clauses} end as {name}"
        for name, when_clauses in cases.items()
    ]


def _first_error_sql(layouts: Sequence[SourceLayout]) -> list[str]:
    """Build SQL for the first error's ``reason`` and ``field_name``, both null for valid records."""
    name_cases = index_cases = ""
    for layout in layouts:
        for index, field in enumerate(layout.fields):
            if field.required:
                when_invalid = (
                    f" when {field.name} is null and source_name = '{layout.name}' then"
                )
                name_cases += f"{when_invalid} '{field.name}'"
                index_cases += f"{when_invalid} {index}"
    return [
        f"case when filled is null then null {name_cases} end as field_name",
        f"""case
            when filled is null then 'broken_quoting'
            when field_name is null then null
            when get(filled, case {index_cases} end) then 'ill_formed'
            else 'missing'
        end as reason""",
    ]


def parse_records(
    records: DataFrame, layouts: Sequence[SourceLayout] = LAYOUTS
) -> DataFrame:
    """Parse the given sources' records into typed fields and error details in a single pass.

    Headers and empty records are skipped.
    """
    predicate = " or ".join(
        f"source_name = '{layout.name}' and record_text not in ('', '{layout.header}')"
        for layout in layouts
    )
    field_names = dict.fromkeys(name for layout in layouts for name in layout.columns)
    # The lambda also keeps the casts out of whole-stage code generation, where they would form a
    # single method that is too large for the JVM to compile and takes twice as long to run.
    non_empty_sql = "transform(fields, field -> field != '') as filled"
    return (
        records.filter(predicate)
        .withColumn("fields", split_fields(F.col("record_text")))
        .selectExpr("*", non_empty_sql, *_values(layouts))
        .selectExpr("*", *_first_error_sql(layouts))
        .selectExpr(*REJECTED_RECORDS.columns, *field_names)
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return records from all sources that fail parsing or casting, each with its first error."""
    # The generator blocks predicate pushdown. A filter pushed into the parsing step would split
    # the record again for every field it references.
    parsed = parse_records(records).select(
        F.inline(F.array(F.struct(*REJECTED_RECORDS.columns)))
    )
    return parsed.filter("reason is not null")


def ingest_records(
    draft: Draft, records: DataFrame, layouts: Sequence[SourceLayout] = LAYOUTS
) -> None:
    """Append valid records to their source's table and invalid ones to the quarantine table."""
    is_rejected = F.isnotnull("reason")
    accepted_table_name = F.concat(F.lit(_ACCEPTED_PREFIX), "source_name")
    draft.distribute(
        [REJECTED_RECORDS, *map(accepted_table, layouts)],
        parse_records(records, layouts).withColumn(
            "record_text", F.when(is_rejected, F.col("record_text"))
        ),
        target=F.when(is_rejected, REJECTED_RECORDS.name).otherwise(
            accepted_table_name
        ),
    )


def accepted_sources(snapshot: Snapshot) -> Sources:
    """Return the stored accepted records in the landing schema, with a null ``load_date``."""
    return Sources.from_layouts(
        lambda layout: snapshot.read(accepted_table(layout))
        .withColumnRenamed("record_no", "row_no")
        .withColumn("load_date", F.lit(None).cast("date"))
    )


def open_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the sources from a landing directory or from a store of ingested CSV records."""
    snapshot = Store(spark, data_dir).snapshot()
    if all(accepted_table(layout).name in snapshot.tables for layout in LAYOUTS):
        return accepted_sources(snapshot)
    return Sources.read(spark, data_dir)
