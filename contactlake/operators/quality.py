"""Data-quality checks on the landing folder and the loaded rows.

They report problems without changing the load: deliveries whose header,
row count or dates look wrong, values that do not parse, repeated call ids,
label spellings the rules treat as different, and lines whose fields slid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactlake.functions.parsing import lenient_date, with_clock_seconds
from contactlake.schema import CLOCK_COLUMNS, EXPECTED_HEADER_LINE, EXPORT_COLUMNS, EXPORT_HEADERS
from contactlake.sources.landing import counted_deliveries, with_file_period


def file_suffix_filter(deliveries: DataFrame) -> DataFrame:
    """The deliveries the load takes: delivery_id, file_name, arrived_at."""
    return counted_deliveries(deliveries).select("delivery_id", "file_name", "arrived_at")


def file_name_period(deliveries: DataFrame) -> DataFrame:
    """Every delivery's Bronze year and month from its name (NULL when it has none)."""
    return with_file_period(deliveries).select("delivery_id", "file_name", "anio", "mes")


def header_drift(deliveries: DataFrame) -> DataFrame:
    """Counted deliveries whose header differs from the export's.

    ``order`` when the same names appear in another order, ``missing`` when
    there is no header line, ``names`` otherwise.
    """
    header = F.col("header_line")
    expected_sorted = F.array_sort(F.array(*[F.lit(h) for h in EXPORT_HEADERS]))
    same_names = F.array_sort(F.split(header, ";")) == expected_sorted
    issue = F.when(header.isNull(), "missing").when(same_names, "order").otherwise("names")
    drifted = counted_deliveries(deliveries).where(header.isNull() | (header != EXPECTED_HEADER_LINE))
    return drifted.select("delivery_id", "file_name", issue.alias("issue"))


def manifest_reconcile(deliveries: DataFrame, call_records: DataFrame) -> DataFrame:
    """Declared against received rows for each delivery with a manifest count."""
    received = call_records.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_n"))
    declared = deliveries.where(F.col("declared_rows").isNotNull())
    joined = declared.join(received, "delivery_id", "left")
    actual = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return joined.select(
        "delivery_id",
        "file_name",
        "declared_rows",
        actual.alias("actual_rows"),
        (actual - F.col("declared_rows")).alias("difference"),
        (actual == F.col("declared_rows")).alias("matches"),
    )


_FILE_DATE = r"^[^_]*_[^_]*_(\d{8})"


def delivery_gaps(deliveries: DataFrame) -> DataFrame:
    """Days without a dated file for a service, between its first and last dated file.

    The calendar of each service is generated from its date range (bounded by
    days, not by files) and the dated files are removed with an anti join.
    """
    name = F.col("file_name")
    dated = counted_deliveries(deliveries).select(
        F.substring_index(name, "_", 1).alias("service"),
        F.when(name.rlike(_FILE_DATE), F.try_to_date(F.regexp_extract(name, _FILE_DATE, 1), "yyyyMMdd")).alias("d"),
    ).where(F.col("d").isNotNull())
    days = dated.select("service", "d").distinct()
    spans = days.groupBy("service").agg(F.min("d").alias("first"), F.max("d").alias("last"))
    calendar = spans.select("service", F.explode(F.sequence("first", "last")).alias("d"))
    missing = calendar.join(days, ["service", "d"], "left_anti")
    return missing.select("service", F.col("d").alias("missing_date"))


def row_fingerprint(columns) -> Column:
    """SHA-256 of the canonical JSON of ``columns`` (NULL fields kept apart from ``''``).

    Equal fingerprints mean equal values short of a SHA-256 collision, so
    counting distinct fingerprints counts distinct rows while shuffling
    32 bytes instead of the rows' text (notes run to several KB).
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"}), 256)


def duplicate_call_ids(loaded: DataFrame) -> DataFrame:
    """Call ids on more than one loaded row: copies, distinct versions, deliveries.

    Each line is reduced to (id, delivery, fingerprint of its 44 values);
    identical lines collapse map-side, then each id counts its copies,
    versions and deliveries, so only narrow keys are shuffled and an id
    repeated across a large share of the load is combined before the shuffle.
    """
    rows = loaded.where(F.col("id_llamada").isNotNull()).select(
        "id_llamada", "delivery_id", row_fingerprint(EXPORT_COLUMNS).alias("fp")
    )
    per_version = rows.groupBy("id_llamada", "delivery_id", "fp").agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_version.groupBy("id_llamada").agg(
        F.sum("_n").cast("long").alias("copies"),
        F.count_distinct("fp").cast("long").alias("versions"),
        F.count_distinct("delivery_id").cast("long").alias("deliveries"),
    )
    return per_id.where(F.col("copies") > 1)


def call_latest_version(deliveries: DataFrame, call_records: DataFrame) -> DataFrame:
    """One row per call id: its line from the latest delivery that holds it.

    An aggregate (``max_by`` ordered by arrival, then delivery id), which
    combines partially before the shuffle however many copies an id has.
    """
    arrivals = counted_deliveries(deliveries).select("delivery_id", "arrived_at")
    rows = call_records.where(F.col("id_llamada").isNotNull()).join(arrivals, "delivery_id")
    line = F.struct("delivery_id", *EXPORT_COLUMNS)
    latest = rows.groupBy("id_llamada").agg(F.max_by(line, F.struct("arrived_at", "delivery_id")).alias("r"))
    return latest.select("r.*")


def late_arrivals(dims_with_period: DataFrame) -> DataFrame:
    """Loaded rows filed under a later period than their own call month.

    Expects loaded rows' ``anio``, ``mes`` and their ``idmes``.
    """
    file_period = F.concat("anio", "mes")
    rows = dims_with_period.select(file_period.alias("file_period"), "idmes").where(
        F.col("file_period").isNotNull() & F.col("idmes").isNotNull() & (F.col("idmes") < F.col("file_period"))
    )
    return rows.groupBy("file_period", "idmes").agg(F.count(F.lit(1)).alias("rows"))


def _column_values(df: DataFrame, columns) -> DataFrame:
    """(column_name, value) for every cell of the given text columns."""
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias(
            "cell"
        )
    ).select("cell.column_name", "cell.value")


def _value_key(c: str, long_text: int) -> Column:
    """A key equal for equal values: ``=`` and the text, or for long texts a SHA-256 marked ``~`` if blank, else ``#``."""
    v = F.col(c)
    digest = F.concat(F.when(v.rlike(r"^\s+$"), F.lit("~")).otherwise(F.lit("#")), F.sha2(v, 256))
    return F.when(F.length(v) > long_text, digest).otherwise(F.concat(F.lit("="), v))


def null_profile(loaded: DataFrame, long_text: int = 64) -> DataFrame:
    """Per export column: rows, NULL, empty, blank and filled values, distinct values.

    Cells become (column, value key) pairs counted per distinct pair first;
    the per-column figures are sums over those counts, and whether a value
    is empty or blank is read off its key. Values longer than ``long_text``
    characters are keyed by their SHA-256, so the exact distinct count
    shuffles 65 characters instead of a note's full text.
    """
    cells = loaded.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), _value_key(c, long_text).alias("key")) for c in EXPORT_COLUMNS])
        ).alias("cell")
    ).select("cell.*")
    counts = cells.groupBy("column_name", "key").agg(F.count(F.lit(1)).alias("n"))
    k = F.col("key")
    short = F.substring(k, 2, 1 << 30)
    empty = k == "="
    blank = k.startswith("~") | (k.startswith("=") & short.rlike(r"^\s+$"))
    per_col = counts.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(k.isNull(), F.col("n")).otherwise(0)).cast("long").alias("nulls"),
        F.sum(F.when(empty, F.col("n")).otherwise(0)).cast("long").alias("empties"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).cast("long").alias("blanks"),
        F.count(k).cast("long").alias("distinct_values"),
    )
    filled = F.col("rows") - F.col("nulls") - F.col("empties") - F.col("blanks")
    return per_col.select("column_name", "rows", "nulls", "empties", "blanks", filled.alias("filled"), "distinct_values")


LABEL_COLUMNS = ("modo_llamada", "tipo_llamada", "estado_llamada", "motivo", "submotivo", "operador", "tipo_cliente")


def normal_label(value: Column) -> Column:
    """Lower case, outer white space removed, inner runs of white space made one space."""
    squeezed = F.regexp_replace(value, r"\s+", " ")
    return F.lower(F.regexp_replace(squeezed, r"^ | $", ""))


def label_variants(loaded: DataFrame, columns=LABEL_COLUMNS) -> DataFrame:
    """Each coded label value with its row count, normal form and number of spellings."""
    values = _column_values(loaded, columns).where(F.col("value").isNotNull())
    per_value = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    with_normal = per_value.withColumn("normal", normal_label(F.col("value")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("column_name", "normal"))
    return with_normal.select("column_name", "value", "normal", "rows", spellings.cast("long").alias("variants"))


def shifted_rows(loaded: DataFrame) -> DataFrame:
    """Lines whose queue-time field holds a date: fields slid one column right."""
    return loaded.where(lenient_date(F.col("hora_cola")).isNotNull()).select("delivery_id", "id_llamada", "hora_cola")


def clock_parse_audit(loaded: DataFrame, columns=CLOCK_COLUMNS) -> DataFrame:
    """Per delivery and clock column: present values, and those that do not parse."""
    parsed = with_clock_seconds(loaded.select("delivery_id", *columns), {f"_s_{c}": c for c in columns})
    cells = parsed.select(
        "delivery_id",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).isNotNull().alias("present"),
                        (F.col(c).isNotNull() & F.col(f"_s_{c}").isNull()).alias("failed"),
                    )
                    for c in columns
                ]
            )
        ).alias("cell"),
    ).select("delivery_id", "cell.*")
    audit = cells.groupBy("delivery_id", "column_name").agg(
        F.count_if("failed").cast("long").alias("failed"), F.count_if("present").cast("long").alias("present")
    )
    return audit.where(F.col("failed") > 0)


QUARANTINE_CHECKS = (
    ("bad_date", "dia"),
    ("bad_time", "hora"),
    ("bad_wait", "tiempo_cola"),
    ("bad_total", "tiempo_total"),
)


def quarantine(loaded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per loaded line and failed check: the value that cannot be read.

    NULL never fails. The lines themselves stay in the load.
    """
    clocks = {f"_s_{c}": c for k, c in QUARANTINE_CHECKS if c != "dia"}
    parsed = with_clock_seconds(loaded.select("delivery_id", "id_llamada", *keep, *[c for _, c in QUARANTINE_CHECKS]),
                                clocks)

    def failure(check: str, column: str) -> Column:
        value = lenient_date(F.col(column)) if column == "dia" else F.col(f"_s_{column}")
        bad = F.col(column).isNotNull() & value.isNull()
        return F.when(bad, F.struct(F.lit(check).alias("check_name"), F.col(column).alias("value")))

    failures = F.explode(F.array(*[failure(k, c) for k, c in QUARANTINE_CHECKS]))
    return parsed.select("delivery_id", "id_llamada", *keep, failures.alias("f")).where("f is not null").select(
        "delivery_id", "id_llamada", "f.check_name", "f.value", *keep
    )


def hangup_cause_mix(loaded: DataFrame) -> DataFrame:
    """Rows per raw hang-up cause and call state, values as given."""
    return loaded.groupBy("causa_colgado", "estado_llamada").agg(F.count(F.lit(1)).alias("calls"))


def handle_time_outliers(measures: DataFrame, long_call_s: int = 3600) -> DataFrame:
    """Calls with negative handle time or a total of ``long_call_s`` or more."""
    negative = F.col("TMO") < 0
    out = measures.where(negative | (F.col("Wra_Aten") >= long_call_s))
    reason = F.when(negative, "negative_handle").otherwise("long_call")
    return out.select("delivery_id", "id_llamada", "TMO", "Wra_Aten", reason.alias("reason"))


def _reference_sql() -> dict[str, str]:
    from contactlake.functions.reference_sql import clock_seconds_sql, lenient_date_sql
    from contactlake.operators.enrich import SILVER_SQL_CTE
    from contactlake.sources.landing import LOADED_ROWS_SQL_CTE

    counted = "folder = 'landing' AND ends_with(file_name, '.csv')"
    period = r"regexp_matches(file_name, '^[^_]*_[^_]*_\d{6}')"
    expected = ", ".join(f"'{h}'" for h in EXPORT_HEADERS)
    cols = ", ".join(EXPORT_COLUMNS)
    other_cols = ", ".join(c for c in EXPORT_COLUMNS if c != "id_llamada")
    clocks = ", ".join(CLOCK_COLUMNS)
    labels = ", ".join(LABEL_COLUMNS)
    w = "WITH " + LOADED_ROWS_SQL_CTE
    ws = "WITH " + SILVER_SQL_CTE
    checks = " UNION ALL ".join(
        f"SELECT delivery_id, id_llamada, '{k}' AS check_name, {c} AS value FROM loaded "
        f"WHERE {c} IS NOT NULL AND {lenient_date_sql(c) if c == 'dia' else clock_seconds_sql(c)} IS NULL"
        for k, c in QUARANTINE_CHECKS
    )
    return {
        "file_suffix_filter": f"SELECT delivery_id, file_name, arrived_at FROM deliveries WHERE {counted}",
        "file_name_period": f"""SELECT delivery_id, file_name,
            CASE WHEN {period} THEN substr(split_part(file_name, '_', 3), 1, 4) END AS anio,
            CASE WHEN {period} THEN substr(split_part(file_name, '_', 3), 5, 2) END AS mes FROM deliveries""",
        "zone_inventory": w + """SELECT anio, mes, CAST(count(DISTINCT delivery_id) AS BIGINT) AS files,
            CAST(count(*) AS BIGINT) AS "rows" FROM loaded GROUP BY anio, mes""",
        "header_drift_check": f"""SELECT delivery_id, file_name,
            CASE WHEN header_line IS NULL THEN 'missing'
                 WHEN list_sort(string_split(header_line, ';')) = list_sort([{expected}]) THEN 'order'
                 ELSE 'names' END AS issue
            FROM deliveries WHERE {counted} AND (header_line IS NULL OR header_line <> '{EXPECTED_HEADER_LINE}')""",
        "manifest_reconcile": """SELECT d.delivery_id, d.file_name, d.declared_rows,
            CAST(coalesce(c.n, 0) AS BIGINT) AS actual_rows,
            CAST(coalesce(c.n, 0) - d.declared_rows AS BIGINT) AS difference,
            coalesce(c.n, 0) = d.declared_rows AS matches
            FROM deliveries d LEFT JOIN (SELECT delivery_id, count(*) AS n FROM call_records GROUP BY 1) c
              ON c.delivery_id = d.delivery_id
            WHERE d.declared_rows IS NOT NULL""",
        "delivery_gaps": rf"""WITH dated AS (
              SELECT DISTINCT split_part(file_name, '_', 1) AS service,
                     TRY_CAST(try_strptime(substr(split_part(file_name, '_', 3), 1, 8), '%Y%m%d') AS DATE) AS d
              FROM deliveries WHERE {counted} AND regexp_matches(file_name, '^[^_]*_[^_]*_\d{{8}}')
            ), ok AS (SELECT * FROM dated WHERE d IS NOT NULL),
            spans AS (SELECT service, min(d) AS lo, max(d) AS hi FROM ok GROUP BY 1),
            cal AS (SELECT service, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM spans)
            SELECT service, d AS missing_date FROM cal
            WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.service = cal.service AND ok.d = cal.d)""",
        "duplicate_call_ids": w + f""", v AS (
              SELECT id_llamada, {other_cols}, count(*) AS n FROM loaded WHERE id_llamada IS NOT NULL GROUP BY ALL
            ), per AS (SELECT id_llamada, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions
                       FROM v GROUP BY 1),
            dl AS (SELECT id_llamada, CAST(count(DISTINCT delivery_id) AS BIGINT) AS deliveries FROM loaded
                   WHERE id_llamada IS NOT NULL GROUP BY 1)
            SELECT per.id_llamada, copies, versions, deliveries FROM per JOIN dl ON per.id_llamada = dl.id_llamada
            WHERE copies > 1""",
        "late_arrivals": ws + """SELECT anio || mes AS file_period, idmes, CAST(count(*) AS BIGINT) AS "rows"
            FROM enriched WHERE anio || mes IS NOT NULL AND idmes IS NOT NULL AND idmes < anio || mes GROUP BY 1, 2""",
        "null_profile": w + f""", cells AS (
              SELECT column_name, value FROM (SELECT {cols} FROM loaded)
              UNPIVOT INCLUDE NULLS (value FOR column_name IN ({cols})))
            SELECT column_name, CAST(count(*) AS BIGINT) AS "rows",
              CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
              CAST(count(*) FILTER (WHERE value = '') AS BIGINT) AS empties,
              CAST(count(*) FILTER (WHERE regexp_full_match(value, '\\s+')) AS BIGINT) AS blanks,
              CAST(count(*) - count(*) FILTER (WHERE value IS NULL) - count(*) FILTER (WHERE value = '')
                   - count(*) FILTER (WHERE regexp_full_match(value, '\\s+')) AS BIGINT) AS filled,
              CAST(count(DISTINCT value) AS BIGINT) AS distinct_values
            FROM cells GROUP BY column_name""",
        "label_variants": w + f""", cells AS (
              SELECT column_name, value FROM (SELECT {labels} FROM loaded)
              UNPIVOT (value FOR column_name IN ({labels}))),
            per AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS "rows" FROM cells GROUP BY 1, 2),
            nrm AS (SELECT *, lower(regexp_replace(regexp_replace(value, '\\s+', ' ', 'g'), '^ | $', '', 'g')) AS normal
                    FROM per)
            SELECT column_name, value, normal, "rows",
                   CAST(count(*) OVER (PARTITION BY column_name, normal) AS BIGINT) AS variants FROM nrm""",
        "shifted_row_detection": w
        + f"SELECT delivery_id, id_llamada, hora_cola FROM loaded WHERE {lenient_date_sql('hora_cola')} IS NOT NULL",
        "clock_parse_audit": w + f""", cells AS (
              SELECT delivery_id, column_name, value FROM (SELECT delivery_id, {clocks} FROM loaded)
              UNPIVOT INCLUDE NULLS (value FOR column_name IN ({clocks})))
            SELECT * FROM (
              SELECT delivery_id, column_name,
                CAST(count(*) FILTER (WHERE value IS NOT NULL AND {clock_seconds_sql('value')} IS NULL) AS BIGINT) AS failed,
                CAST(count(value) AS BIGINT) AS present
              FROM cells GROUP BY 1, 2) WHERE failed > 0""",
        "raw_validation_quarantine": w + checks,
        "hangup_cause_mix": w
        + "SELECT causa_colgado, estado_llamada, CAST(count(*) AS BIGINT) AS calls FROM loaded GROUP BY ALL",
        "handle_time_outliers": ws + """SELECT delivery_id, id_llamada, TMO, Wra_Aten,
            CASE WHEN TMO < 0 THEN 'negative_handle' ELSE 'long_call' END AS reason
            FROM enriched WHERE TMO < 0 OR Wra_Aten >= 3600""",
    }


# Reference SQL (DuckDB) of the quality checks, by check name.
QUALITY_SQL = _reference_sql()

# Each query's reference SQL under its own name.
FILE_SUFFIX_FILTER_SQL = QUALITY_SQL["file_suffix_filter"]
FILE_NAME_PERIOD_SQL = QUALITY_SQL["file_name_period"]
ZONE_INVENTORY_SQL = QUALITY_SQL["zone_inventory"]
HEADER_DRIFT_CHECK_SQL = QUALITY_SQL["header_drift_check"]
MANIFEST_RECONCILE_SQL = QUALITY_SQL["manifest_reconcile"]
DELIVERY_GAPS_SQL = QUALITY_SQL["delivery_gaps"]
DUPLICATE_CALL_IDS_SQL = QUALITY_SQL["duplicate_call_ids"]
LATE_ARRIVALS_SQL = QUALITY_SQL["late_arrivals"]
NULL_PROFILE_SQL = QUALITY_SQL["null_profile"]
LABEL_VARIANTS_SQL = QUALITY_SQL["label_variants"]
SHIFTED_ROW_DETECTION_SQL = QUALITY_SQL["shifted_row_detection"]
CLOCK_PARSE_AUDIT_SQL = QUALITY_SQL["clock_parse_audit"]
RAW_VALIDATION_QUARANTINE_SQL = QUALITY_SQL["raw_validation_quarantine"]
HANGUP_CAUSE_MIX_SQL = QUALITY_SQL["hangup_cause_mix"]
HANDLE_TIME_OUTLIERS_SQL = QUALITY_SQL["handle_time_outliers"]
