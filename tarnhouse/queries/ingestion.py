"""Ingestion and audit queries for the landing zone."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.jobs.ingest import PARSERS, Ingestion, ingest_evolving_json, ingest_files
from tarnhouse.operators import landing_audit
from tarnhouse.operators.profiling import profile_text_completeness
from tarnhouse.queries.workspace import landed_before, new_namespace
from tarnhouse.sources.datasets import LANDED_RECORD_SCHEMA, dataset_path, read_dataset

# Shared CTEs: JSON lines that parse as an object, and their members (last duplicate key is kept).
JSON_MEMBERS = """
objects AS (
    SELECT * FROM landed_lines WHERE ends_with(file_path, '.json')
    AND CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' END
), members AS (
    SELECT file_path, line_no, landed_at, member.key, member.type, member.value,
           if(member.type = 'VARCHAR', member.value ->> '$', NULL) AS text
    FROM objects, json_each(line_text) member
    QUALIFY row_number() OVER (PARTITION BY file_path, line_no, key ORDER BY member.id DESC) = 1
)"""

# Per-line results for the CSV and JSON files: either the parsed values or a reject reason.
CSV_OUTCOMES_SQL = """
WITH lines AS (
    SELECT * FROM landed_lines WHERE ends_with(file_path, '.csv')
), headers AS (
    SELECT file_path, string_split(line_text, ',') AS names FROM lines
    WHERE line_no = 1 AND len(list_intersect(names, ['id', 'dt', 'label', 'note'])) = len(names)
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
        lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
    ) AS fields
    FROM lines LEFT JOIN headers USING (file_path) WHERE line_no <> 1 OR names IS NULL
), judged AS (
    SELECT *, fields[list_position(names, 'id')] AS id_text, CASE
        WHEN names IS NULL THEN 'bad_header'
        WHEN line_text = '' OR len(fields) <> len(names)
          OR NOT regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN 'bad_shape'
        WHEN NOT regexp_full_match(id_text, '-?[0-9]+')
          OR (id_text IS NOT NULL AND TRY_CAST(id_text AS BIGINT) IS NULL) THEN 'bad_id'
    END AS reject_reason
    FROM split
)
SELECT file_path, line_no, id_text::BIGINT AS id, fields[list_position(names, 'dt')] AS dt,
       fields[list_position(names, 'label')] AS label, fields[list_position(names, 'note')] AS note,
       reject_reason
FROM judged WHERE reject_reason IS NULL
UNION ALL
SELECT file_path, line_no, NULL, NULL, NULL, NULL, reject_reason
FROM judged WHERE reject_reason IS NOT NULL
"""
JSON_OUTCOMES_SQL = f"""
WITH {JSON_MEMBERS}, parsed AS (
    SELECT file_path, line_no,
           max(TRY_CAST(value::VARCHAR AS BIGINT)) FILTER (key = 'id') AS id,
           max(text) FILTER (key = 'dt') AS dt, max(text) FILTER (key = 'label') AS label,
           max(text) FILTER (key = 'note') AS note,
           count(*) FILTER (type <> 'NULL' AND CASE
               WHEN key = 'id' THEN type NOT IN ('BIGINT', 'UBIGINT')
                                    OR TRY_CAST(value::VARCHAR AS BIGINT) IS NULL
               WHEN key IN ('dt', 'label', 'note') THEN type <> 'VARCHAR' END) AS misfits
    FROM objects LEFT JOIN members USING (file_path, line_no) GROUP BY file_path, line_no
)
SELECT file_path, line_no, id, dt, label, note, NULL AS reject_reason FROM parsed WHERE misfits = 0
UNION ALL
SELECT file_path, line_no, NULL, NULL, NULL, NULL, if(misfits IS NULL, 'bad_json', 'bad_type')
FROM landed_lines LEFT JOIN parsed USING (file_path, line_no)
WHERE ends_with(file_path, '.json') AND misfits IS DISTINCT FROM 0
"""


def ingest_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed CSV and JSON lines and return loaded and rejected counts per file."""
    namespace = new_namespace(spark)
    lines_df = read_dataset(spark, data_dir, "landed_lines")
    for file_format in PARSERS:
        ingestion = Ingestion(namespace.table("records"), file_format)
        ingestion.load_lines(lines_df)
    return ingestion.files.read().select("file_path", "loaded_lines", "rejected_lines")


INGEST_RAW_SQL = f"""
SELECT file_path, count(line_no) - count(reject_reason) AS loaded_lines,
       count(reject_reason) AS rejected_lines
FROM (SELECT DISTINCT file_path FROM landed_lines)
LEFT JOIN (({CSV_OUTCOMES_SQL}) UNION ALL ({JSON_OUTCOMES_SQL})) USING (file_path)
WHERE ends_with(file_path, '.csv') OR ends_with(file_path, '.json')
GROUP BY file_path
"""


def ingest_raw_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest Parquet files with three schema versions into one table, matching columns by name."""
    dataset_names = ("plain_rows", "noted_rows", "dated_rows")
    paths = {name: dataset_path(data_dir, name) for name in dataset_names}
    return ingest_files(new_namespace(spark).table("records"), paths).read()


INGEST_RAW_PARQUET_SQL = """
SELECT id, NULL AS dt, label, NULL AS note, 'plain_rows' AS origin FROM plain_rows
UNION ALL SELECT id, NULL, label, note, 'noted_rows' FROM noted_rows
UNION ALL SELECT id, dt, label, NULL, 'dated_rows' FROM dated_rows
"""


def ingest_with_new_columns(
    spark: SparkSession,
    data_dir: str,
    second_run_from: datetime = datetime(2026, 2, 15),
) -> DataFrame:
    """Ingest JSON files in two runs with schema evolution and report text column completeness."""
    table = new_namespace(spark).table("records")
    lines_df = read_dataset(spark, data_dir, "landed_lines")
    in_first_run = landed_before(second_run_from)
    first_run_cols = ingest_evolving_json(
        table, lines_df.filter(in_first_run), run_no=1
    )
    second_run_cols = ingest_evolving_json(
        table, lines_df.filter(~in_first_run), run_no=2
    )

    name_col = F.col("column_name")
    added_in_run = (
        F.when(name_col.isin(first_run_cols), 1)
        .when(name_col.isin(second_run_cols), 2)
        .otherwise(0)
    )
    return profile_text_completeness(table.read()).select(
        name_col,
        added_in_run.alias("added_in_run"),
        "filled_rows",
        "null_rows",
        "distinct_values",
    )


INGEST_WITH_NEW_COLUMNS_SQL = f"""
WITH {JSON_MEMBERS}, cells AS (
    SELECT key, text, if(landed_at < '2026-02-15', 1, 2) AS run_no FROM members
    WHERE text IS NOT NULL AND key <> 'id' AND regexp_full_match(key, '[a-z][a-z0-9_]*')
    UNION ALL SELECT unnest(['dt', 'label']), NULL, 0
)
SELECT key AS column_name, min(run_no) AS added_in_run, count(text) AS filled_rows,
       (SELECT count(*) FROM objects) - count(text) AS null_rows,
       count(DISTINCT text) AS distinct_values
FROM cells GROUP BY key
"""


def landed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in landed JSON files, and when each first appeared."""
    return landing_audit.detect_schema_drift(
        read_dataset(spark, data_dir, "landed_lines"), LANDED_RECORD_SCHEMA
    )


LANDED_SCHEMA_DRIFT_SQL = f"""
WITH {JSON_MEMBERS}, kinds AS (
    SELECT *, CASE WHEN type = 'VARCHAR' THEN 'string'
                   WHEN type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(type)
                   ELSE 'number' END AS kind
    FROM members
)
SELECT key AS field_name, kind AS json_type, count(*) AS line_count,
       count(DISTINCT file_path) AS file_count, min(landed_at) AS first_landed_at,
       (key = 'id' AND kind IN ('number', 'null'))
       OR (key IN ('dt', 'label', 'note') AND kind IN ('string', 'null')) AS is_declared
FROM kinds GROUP BY key, kind
"""


def duplicate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that duplicate an earlier file's content under a different name."""
    return landing_audit.find_duplicate_files(
        read_dataset(spark, data_dir, "landed_lines")
    )


DUPLICATE_LANDED_FILES_SQL = """
WITH files AS (
    SELECT file_path, list((line_no, line_text) ORDER BY line_no) AS content,
           count(*) AS line_count, min(landed_at) AS landed_at
    FROM landed_lines GROUP BY file_path
)
SELECT file_path,
       first(file_path) OVER (PARTITION BY content ORDER BY landed_at, file_path) AS original_path,
       line_count
FROM files QUALIFY file_path <> original_path
"""
