"""DuckDB common table expressions (CTEs) and SQL fragments shared by the plans' queries."""

# steps: the nine offsets of a 3 x 3 neighborhood.
NEIGHBOR_OFFSETS_CTE = (
    "steps AS (SELECT i // 3 - 1 AS dr, i % 3 - 1 AS dc FROM range(9) AS t(i))"
)

# cells: one row per occupied cell.
CELLS_CTE = f"""{NEIGHBOR_OFFSETS_CTE},
cells AS (
    SELECT grid_id, r, c, count(*) AS readings, sum(coalesce(v, 0))::BIGINT AS v
    FROM cell_readings
    WHERE grid_id IS NOT NULL AND r IS NOT NULL AND c IS NOT NULL
    GROUP BY ALL
)"""

IN_EXTENT_PREDICATE = "r BETWEEN 1 AND height AND c BETWEEN 1 AND width"
VALID_POSITION_PREDICATE = f"(height IS NULL OR width IS NULL OR {IN_EXTENT_PREDICATE})"

# clipped: the cells within their grid's extent. Unbounded grids keep all of their cells.
CLIPPED_CELLS_CTE = f"""{CELLS_CTE},
clipped AS (SELECT cells.* FROM cells LEFT JOIN grids USING (grid_id) WHERE {VALID_POSITION_PREDICATE})"""

# winners: the latest valid edit for each position.
LATEST_EDITS_CTE = """
winners AS (
    SELECT grid_id, r, c, op, coalesce(v, 0) AS v, edit_id
    FROM cell_edits
    WHERE op IN ('set', 'clear') AND COLUMNS(['grid_id', 'r', 'c', 'ts']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY grid_id, r, c ORDER BY ts DESC, edit_id DESC) = 1
)"""

STANDARD_RULE_PREDICATE = "n = 3 OR (occupied AND n = 2)"


def neighborhood_subquery(cells_table: str, bounded: bool) -> str:
    """Build a subquery with ``occupied`` and neighbor count ``n`` for each cell and its adjacent positions."""
    return f"""(
    SELECT grid_id, r, c, occupied, n
    FROM (
        SELECT grid_id, r + dr AS r, c + dc AS c,
               bool_or(dr = 0 AND dc = 0) AS occupied, count(*) FILTER (dr <> 0 OR dc <> 0) AS n
        FROM {cells_table}, steps
        GROUP BY ALL
    ) {f"LEFT JOIN grids USING (grid_id) WHERE {VALID_POSITION_PREDICATE}" if bounded else ""}
)"""


def build_pass_ctes(
    cells_table: str, prefix: str, num_passes: int, predicate: str, bounded: bool
) -> str:
    """Build CTEs ``<prefix>0`` to ``<prefix><num_passes>`` with the initial cells and the cells after each pass."""
    ctes = [f"{prefix}0 AS (SELECT grid_id, r, c FROM {cells_table})"]
    for pass_no in range(num_passes):
        subquery = neighborhood_subquery(f"{prefix}{pass_no}", bounded)
        ctes.append(
            f"{prefix}{pass_no + 1} AS MATERIALIZED (SELECT grid_id, r, c FROM {subquery} WHERE {predicate})"
        )
    return ",\n".join(ctes)


def to_utc_sql(timestamp_expr: str) -> str:
    """Build SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def strict_json_object_sql(text_expr: str) -> str:
    """Build SQL that returns the text if it is a strictly valid JSON object, or NULL otherwise.

    DuckDB's own validation also accepts NaN and trailing commas.
    """
    without_strings = rf"""regexp_replace({text_expr}, '"(\\.|[^"\\])*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({text_expr}) AND regexp_matches({text_expr}, '^\s*[{{]')
        AND NOT regexp_matches({without_strings}, '(?i)nan|inf|,\s*[}}\]]') THEN {text_expr} END"""


def to_micros_sql(seconds_expr: str) -> str:
    """Build SQL that converts seconds to microseconds, rounding half up on the decimal, not binary, value."""
    return f"(try_cast({seconds_expr}::VARCHAR AS DECIMAL(18, 6)) * 1000000::DECIMAL(20, 0))::BIGINT"


# usable: the valid metrics records included in reports. NaN needs an explicit check, because DuckDB skips
# range filters that a file's statistics appear to satisfy, and those statistics exclude NaN.
VALID_RUNS_CTE = f"""
usable AS (
    SELECT * REPLACE ({to_utc_sql("ts")} AS ts),
           {to_micros_sql("time_comp")} AS comp_us, cpus::BIGINT * threads_per_cpu AS workers
    FROM run_metrics
    WHERE COLUMNS(*) IS NOT NULL AND least(tam, cpus, threads_per_cpu) > 0
      AND time_comp BETWEEN 0 AND 1e6 AND time_total BETWEEN 0 AND 1e6 AND NOT isnan(time_comp + time_total)
)"""

# requests: deduplicated, parsed and validated requests.
REQUESTS_CTE = rf"""
payloads AS (
    SELECT DISTINCT request_id, client_id, {to_utc_sql("received_at")} AS received_at,
           CASE WHEN format = 'json' THEN {strict_json_object_sql("payload")} END AS document,
           CASE WHEN format = 'line' AND contains(payload, ',') THEN payload END AS line
    FROM request_log
),
request_texts AS (
    SELECT *,
           CASE WHEN json_type(document, '$.engine') = 'VARCHAR' THEN document ->> '$.engine'
                ELSE line[:instr(line, ',') - 1] END AS engine,
           CASE WHEN json_type(document, '$.pow') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN document ->> '$.pow'
                ELSE line[instr(line, ',') + 1:] END AS pow_text
    FROM payloads
),
requests AS (
    SELECT request_id, client_id, received_at, engine, metric_engine, min_pow, max_pow,
           try_cast(regexp_extract(pow_text, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER) AS pow,
           CASE WHEN pow BETWEEN 3 AND 12 THEN 1 << pow END AS tam,
           4 * (tam - 3) AS steps,
           CASE WHEN pow IS NULL THEN 'malformed'
                WHEN metric_engine IS NULL THEN 'unknown_engine'
                WHEN pow NOT BETWEEN min_pow AND max_pow THEN 'out_of_range'
                ELSE 'ok' END AS status
    FROM request_texts LEFT JOIN engine_limits USING (engine)
)"""

# replies: deduplicated replies with their parsed outcome.
REPLIES_CTE = rf"""
reply_texts AS (
    SELECT DISTINCT *, regexp_extract(
        message, '^Result: (OK|FAILED)\. Compute time: ([0-9]{{1,9}}\.[0-9]{{4}}) s\.$', ['verdict', 'seconds']
    ) AS result
    FROM reply_log
),
replies AS (
    SELECT request_id, status AS reply_status, {to_utc_sql("replied_at")} AS replied_at,
           CASE WHEN result.verdict <> '' THEN lower(result.verdict)
                WHEN message ^@ 'Accepted:' THEN 'accepted'
                WHEN message ^@ 'Rejected:' OR message ^@ 'Unknown engine' THEN 'rejected'
                WHEN message ^@ 'Timeout:' THEN 'timeout'
                WHEN message ^@ 'Unreachable:' OR message ^@ 'Internal error' THEN 'error'
                ELSE 'unreadable' END AS outcome,
           (try_cast(result.seconds AS DECIMAL(30, 4)) * 1000000)::BIGINT AS comp_us
    FROM reply_texts
)"""


def _json_field_sql(field_name: str, json_types: str, sql_type: str) -> str:
    value_expr = f"""try_cast(document ->> '$."{field_name}"' AS {sql_type})"""
    finite_check = f" AND isfinite({value_expr})" if sql_type == "DOUBLE" else ""
    return f"""CASE WHEN json_type(document, '$."{field_name}"') IN ({json_types}){finite_check} THEN {value_expr} END"""


_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_JSON_NUMERIC_TYPES = f"{_JSON_INTEGER_TYPES}, 'DOUBLE'"

# documents: each line's JSON object, or NULL if invalid. parsed: the nine typed fields of each document.
METRIC_DOCUMENTS_CTE = rf"""
documents AS (
    SELECT line_id, {to_utc_sql("received_at")} AS received_at, {strict_json_object_sql("line")} AS document FROM metric_lines
),
members AS (
    SELECT line_id, received_at,
           {_json_field_sql("engine", "'VARCHAR'", "VARCHAR")} AS engine,
           {_json_field_sql("tam", _JSON_INTEGER_TYPES, "INTEGER")} AS tam,
           {_json_field_sql("cpus", _JSON_INTEGER_TYPES, "INTEGER")} AS cpus,
           {_json_field_sql("threads_per_cpu", _JSON_INTEGER_TYPES, "INTEGER")} AS threads_per_cpu,
           {_json_field_sql("time_init", _JSON_NUMERIC_TYPES, "DOUBLE")} AS time_init,
           {_json_field_sql("time_comp", _JSON_NUMERIC_TYPES, "DOUBLE")} AS time_comp,
           {_json_field_sql("time_final", _JSON_NUMERIC_TYPES, "DOUBLE")} AS time_final,
           {_json_field_sql("time_total", _JSON_NUMERIC_TYPES, "DOUBLE")} AS time_total,
           {_json_field_sql("@timestamp", f"{_JSON_INTEGER_TYPES}, 'VARCHAR'", "VARCHAR")} AS stamp,
           CASE WHEN regexp_full_match(stamp, '[0-9]+') AND try_cast(stamp AS BIGINT) < 253402300800000
                     THEN make_timestamp(stamp::BIGINT * 1000)
                WHEN regexp_full_match(stamp, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?Z')
                     AND stamp >= '0001' THEN try_cast(stamp AS TIMESTAMP) END AS ts
    FROM documents
),
parsed AS (
    SELECT *, engine || tam || cpus || threads_per_cpu || time_init || time_comp || time_final || time_total || ts
              IS NOT NULL AS valid
    FROM members
),
chartable AS (
    SELECT *, {to_micros_sql("time_comp")} AS comp_us FROM parsed WHERE valid AND time_comp BETWEEN 0 AND 1e6
)"""
