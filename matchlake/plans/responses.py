"""Jobs over the raw provider responses ``api_responses`` and the request plan.

Bodies are parsed once into variants on the executors. Records are the
elements of accepted bodies (status 200 and a complete JSON array); repeats
across overlapping windows are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import schema
from matchlake.functions.columns import blank_to_null, is_date_text, is_integer_text, is_time_text
from matchlake.functions.lineage import cut_lineage
from matchlake.operators import normalize as N
from matchlake.operators.relational import anti_join_null_safe
from matchlake.plans import storage
from matchlake.plans.common import read_plan, read_responses, run_dir, table_counts
from matchlake.plans.warehouse import materialize
from matchlake.sources import responses as S

RECORD_ID = ["response_id", "element_index"]


def classified(spark: SparkSession, root: str) -> DataFrame:
    return S.classify_responses(read_responses(spark, root))


def accepted_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of accepted responses: response_id, window_id, league_id, requested_at, element_index, record."""
    return S.decode_records(classified(spark, root))


def fetch_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """Audit row per response: accepted or why not, record count and body size; written as a table.

    The audit never holds the body or any request secret.
    """
    audit = classified(spark, root).select(
        "response_id", "window_id", "status_code", "accepted", "reason", "record_count",
        F.octet_length("body").cast("long").alias("body_bytes"),
    )
    return materialize(spark, audit, f"{run_dir(spark, 'fetch_audit_log')}/fetch_audit_log")


def quarantine_rejected(spark: SparkSession, responses: DataFrame, path: str) -> DataFrame:
    """Append rejected responses, unchanged and with their reason, to the table at ``path``.

    Responses already quarantined there are skipped, so a rerun adds nothing.
    Returns the rejected rows of this input.
    """
    rejected = S.classify_responses(responses).where(~F.col("accepted")).select(
        "response_id", "window_id", "requested_at", "status_code", "reason", "body"
    )
    known = storage.read_if_exists(spark, path)
    new = rejected if known is None else anti_join_null_safe(rejected, known, "response_id")
    storage.append_rows(spark, new, path, known_nonempty=known is None)
    return rejected


def response_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine table of rejected responses, built twice to show a rerun adds nothing."""
    path = f"{run_dir(spark, 'response_quarantine')}/quarantine"
    responses = read_responses(spark, root)
    quarantine_rejected(spark, responses, path)
    quarantine_rejected(spark, responses, path)
    return storage.read(spark, path)


def feed_json_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per record: ids, key text fields, list sizes and whether it has a venue object."""
    record = F.col("record")

    def size(*keys: str) -> Column:
        # One field is enough to count the elements.
        elements = F.try_variant_get(record, S.json_path(keys), "array<struct<time: string>>")
        return F.when(elements.isNotNull(), F.size(elements))

    lineups = [size("lineup", side, name) for side in schema.SIDES for name in ("starting_lineups", "substitutes")]
    return accepted_records(spark, root).select(
        *RECORD_ID, *[S.variant_text(record, (name,)).alias(name) for name in ("match_id", "match_round", "match_time")],
        size("goalscorer").alias("goal_count"),
        size("cards").alias("card_count"),
        (lineups[0] + lineups[1] + lineups[2] + lineups[3]).alias("lineup_count"),
        F.try_variant_get(record, "$['venue']", "map<string,variant>").isNotNull().alias("has_venue"),
    )


def feed_leaf_paths(spark: SparkSession, root: str) -> DataFrame:
    """Every leaf path over all records with the JSON kinds seen there and how many records have it."""
    return leaf_path_summary(S.record_structure(accepted_records(spark, root)))


def _record_paths(structure: DataFrame) -> DataFrame:
    """``path``, ``kind`` and ``n`` of the fields of records, those of list elements left out."""
    return structure.where(F.col("list").isNull() & (F.size("keys") > 0)).select(
        F.array_join("keys", ".").alias("path"), "kind", "n")


def leaf_path_summary(structure: DataFrame) -> DataFrame:
    return _record_paths(structure).where(F.col("kind") != "object").groupBy("path").agg(
        F.array_join(F.array_sort(F.collect_set("kind")), ",").alias("kinds"),
        F.max(F.col("kind") == "array").alias("is_list"),
        F.sum("n").alias("record_count"),
    )


def feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Where records depart from the declared shape: undeclared paths, missing paths, wrong kinds.

    The declared paths are a small literal table joined to the distinct
    (path, kind) counts, so only aggregated counts meet the declaration.
    """
    structure = cut_lineage(S.record_structure(accepted_records(spark, root)))
    declared = spark.createDataFrame(sorted(schema.declared_kinds().items()), "path string, declared string")
    per_kind = _record_paths(structure)
    per_path = per_kind.groupBy("path").agg(F.sum("n").alias("present"))
    total = structure.where(F.col("list").isNull() & (F.size("keys") == 0)).agg(F.sum("n")).first()[0] or 0
    undeclared = per_path.join(declared, "path", "left_anti").select(
        "path", F.lit("undeclared").alias("issue"), F.col("present").alias("record_count"))
    missing = declared.join(per_path, "path", "left").select(
        "path", F.lit("missing").alias("issue"),
        (F.lit(total) - F.coalesce(F.col("present"), F.lit(0))).alias("record_count"),
    )
    wrong = per_kind.join(declared, "path").where(
        (F.col("kind") != F.col("declared")) & (F.col("kind") != "null")
    ).groupBy("path").agg(F.sum("n").alias("record_count")).select(
        "path", F.lit("kind").alias("issue"), "record_count")
    return undeclared.unionByName(missing).unionByName(wrong).where(F.col("record_count") > 0).select(
        "path", "issue", F.col("record_count").cast("long"))


# Fields checked before the warehouse build, with the test each must pass.
INTEGER_FIELDS = [
    "match_id", "country_id", "league_id", "match_round", "match_hometeam_id", "match_awayteam_id",
    "match_hometeam_score", "match_awayteam_score",
    "match_hometeam_halftime_score", "match_awayteam_halftime_score",
    "match_hometeam_extra_score", "match_awayteam_extra_score",
    "match_hometeam_penalty_score", "match_awayteam_penalty_score",
    "match_hometeam_ft_score", "match_awayteam_ft_score",
]


def cast_failures(typed: DataFrame, id_cols: list[str]) -> DataFrame:
    """One row per (record, field) whose text would fail a strict cast.

    ``''`` counts as NULL and NULL passes. Fields are stacked into
    (column_name, value, ok) triples in one pass over the records.
    """
    checks: list[Column] = []
    for f in INTEGER_FIELDS:
        v = blank_to_null(F.col(f))
        checks.append(F.struct(F.lit(f).alias("column_name"), F.col(f).alias("value"), is_integer_text(v).alias("ok")))
    for f, test in (("match_date", is_date_text), ("match_time", is_time_text)):
        v = blank_to_null(F.col(f))
        checks.append(F.struct(F.lit(f).alias("column_name"), F.col(f).alias("value"), test(v).alias("ok")))
    return typed.select(*id_cols, F.col("match_id").alias("_mid"), F.inline(F.array(*checks))).where(
        ~F.col("ok")
    ).select(*id_cols, F.col("_mid").alias("match_id"), "column_name", "value")


def staging_cast_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records whose typed fields would fail strict casts, written to a quarantine table."""
    typed = S.typed_records(accepted_records(spark, root), RECORD_ID)
    bad = cast_failures(typed, RECORD_ID)
    return materialize(spark, bad, f"{run_dir(spark, 'staging_cast_quarantine')}/cast_quarantine")


def _text(element: Column, *names: str) -> Column:
    """First filled field of a list element."""
    return F.coalesce(*[blank_to_null(element[n]) for n in names])


def _minute(goal: Column, part: int) -> Column:
    return F.split_part(_text(goal, "time"), F.lit("+"), F.lit(part))


_PLAYER_VALUES = {
    "player_key": (lambda e: _text(e, "player_key"), "bigint"),
    "lineup_position": (lambda e: _text(e, "lineup_position"), "int"),
    "lineup_number": (lambda e: _text(e, "lineup_number"), "int"),
}
# Per kind of list, the values that the warehouse turns into integers.
LIST_VALUES = {
    "goalscorer": {
        "scorer_id": (lambda e: _text(e, "home_scorer_id", "away_scorer_id"), "bigint"),
        "assist_id": (lambda e: _text(e, "home_assist_id", "away_assist_id"), "bigint"),
        "time": (lambda e: _minute(e, 1), "int"),
        "stoppage_time": (lambda e: blank_to_null(_minute(e, 2)), "int"),
    },
    "cards": {"player_id": (lambda e: _text(e, "away_player_id", "home_player_id"), "bigint")},
    "starting_lineups": _PLAYER_VALUES,
    "substitutes": _PLAYER_VALUES,
    "coach": {"player_key": (lambda e: _text(e, "player_key"), "bigint")},
}


def _element_failures(name: str) -> Callable[[Column], Column]:
    """Function from an element of the list ``name`` to its checks that failed."""
    def failures(element: Column) -> Column:
        checks = [F.struct(F.lit(f"{name}.{field}").alias("column_name"), value(element).alias("value"),
                           is_integer_text(value(element), type_).alias("ok"))
                  for field, (value, type_) in LIST_VALUES[name].items()]
        return F.filter(F.array(*checks), lambda check: ~check["ok"])
    return failures


def list_cast_failures(typed: DataFrame, id_cols: list[str], lists: Sequence[str] = tuple(LIST_VALUES)) -> DataFrame:
    """One row per value inside ``lists`` that would fail a strict cast, columns as in :func:`cast_failures`."""
    found = []
    for name in lists:
        columns = [F.col(name)] if name in typed.columns else [F.col("lineup")[side][name] for side in schema.SIDES]
        found += [F.coalesce(F.flatten(F.transform(c, _element_failures(name))), F.array()) for c in columns]
    return typed.select(*id_cols, "match_id", F.inline(F.concat(*found))).drop("ok")


def quarantine_uncastable(spark: SparkSession, typed: DataFrame, path: str,
                          lists: Sequence[str] = tuple(LIST_VALUES)) -> DataFrame:
    """Write the values that would fail a strict cast to ``path``; returns the typed records without any.

    Match-level fields are always checked, elements only in ``lists``. The records
    are read several times, so they should come from a written table.
    """
    bad = materialize(
        spark, cast_failures(typed, RECORD_ID).unionByName(list_cast_failures(typed, RECORD_ID, lists)), path)
    return typed.join(bad.select(*RECORD_ID).distinct(), RECORD_ID, "left_anti").select(*typed.columns)


def check_windows(plan: DataFrame, classified_responses: DataFrame) -> None:
    """Fail when a planned window was tried and none of its tries was accepted.

    Takes responses already passed through ``classify_responses``. Only the
    number of such windows reaches the driver; the message names no request
    parameter.
    """
    per_window = classified_responses.groupBy("window_id").agg(
        F.max(F.col("accepted").cast("int")).alias("ok"))
    failed = plan.select("window_id").join(per_window, "window_id").where(F.col("ok") == 0).count()
    if failed:
        raise RuntimeError(f"{failed} planned window(s) have no accepted response")


def staging_tables(records: DataFrame, carry: tuple[str, ...] = (), declared: bool = True) -> dict[str, DataFrame]:
    """Split record variants into ``matches`` and one table per list path, ``carry`` columns last.

    Declared fields always become columns, unless ``declared`` is false; other
    fields of records and list elements pass through (``venue.city`` becomes
    ``venue_city``).
    """
    return N.variant_normalize(records, N.VariantLayout.from_structure(S.record_structure(records), declared), carry=carry)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, filled values, distinct values and longest value of every column of ``tables``.

    Every table is read once, as (table, column, value) rows that are counted
    before they are shuffled, so a common value costs one row for each task.
    """
    parts = [df.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in df.columns])))
        for name, df in tables.items()]
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    names = ["table_name", "column_name"]
    filled = F.col("value").isNotNull()
    return values.groupBy(*names, "value").agg(F.count(F.lit(1)).alias("n")).groupBy(*names).agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"), F.max(F.length("value")).alias("max_length"))


def staging_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column that fetched records bring into staging, undeclared ones included.

    The staging tables are written with exactly the columns in which any record
    or list element has a text, number or boolean.
    """
    records = cut_lineage(accepted_records(spark, root).select(*RECORD_ID, "record"))
    target = run_dir(spark, "staging_column_profile")
    tables = {name: df for name, df in staging_tables(records, declared=False).items() if df.columns}
    written = {name: materialize(spark, df, f"{target}/{name}") for name, df in tables.items()}
    return column_profile(written)


def extract_load(spark: SparkSession, root: str, target: str, max_length: int | None = None) -> dict[str, DataFrame]:
    """Load every accepted response of the plan's windows into staging under ``target``.

    Each staging table is replaced as a whole. Records that can't be read whole
    are kept as text in ``_unread_records`` beside the tables. With ``max_length`` a text
    value longer than that many characters fails the load.
    """
    plan = read_plan(spark, root)
    # Bodies are parsed once; the window check and the decoding share the result.
    c = cut_lineage(S.classify_responses(read_responses(spark, root)).select(
        "response_id", "window_id", "league_id", "requested_at", "accepted", "records", "unread"))
    check_windows(plan, c)
    materialize(spark, S.unread_records(c), f"{target}/_unread_records")
    recs = S.decode_records(c).join(plan.select("window_id"), "window_id", "left_semi")
    recs = cut_lineage(recs.select(*RECORD_ID, "requested_at", "record"))
    tables = staging_tables(recs)
    if max_length is not None:
        tables = N.enforce_max_length(tables, max_length)
    return {n: materialize(spark, df, f"{target}/{n}") for n, df in tables.items()}


def extract_load_feed(spark: SparkSession, root: str) -> DataFrame:
    """Fetch plan responses to staging; one row per staging table with its row count."""
    written = extract_load(spark, root, run_dir(spark, "extract_load_feed"))
    return table_counts(written)


def staging_length_check(spark: SparkSession, root: str, limit: int = 255) -> DataFrame:
    """Staged text values longer than ``limit`` code points, per table, column and match."""
    recs = cut_lineage(accepted_records(spark, root).select(*RECORD_ID, "record"))
    return N.long_values(staging_tables(recs), limit)
