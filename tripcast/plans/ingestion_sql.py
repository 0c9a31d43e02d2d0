"""DuckDB SQL reference queries for the file ingestion jobs."""

from tripcast.plans.shared_sql import CLASS_NAMES, cell_statistics
from tripcast.sources.schemas import EVENTS_SCHEMA, LABELLED_USERS_SCHEMA

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_TYPE_PATTERNS = {
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?",
}


def _split_csv_fields(line: str) -> str:
    return f"""
        CASE WHEN regexp_full_match({line}, '({_CSV_FIELD_PATTERN})(,({_CSV_FIELD_PATTERN}))*') THEN [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all({line} || ',', '({_CSV_FIELD_PATTERN}),', 1)
        ] END
    """


def _parse_and_validate_lines(table: str, schema, also_bad: str = "false") -> str:
    """Build SQL that parses non-empty data lines in ``table`` and flags errors in ``problem``."""
    select_exprs, error_conditions = [], [also_bad]
    for field in schema:
        raw_value = f"fields[list_position(header, '{field.name}')]"
        data_type = field.dataType.simpleString()
        value = raw_value
        if data_type != "string":
            matches_pattern = (
                f"regexp_full_match({raw_value}, '{_TYPE_PATTERNS[data_type]}')"
            )
            value = f"if({matches_pattern}, try_cast({raw_value} AS {data_type}), NULL)"
            error_conditions.append(f"{raw_value} IS NOT NULL AND {value} IS NULL")
        select_exprs.append(f"{value} AS {field.name}")
    return f"""
        WITH files AS (
            SELECT file_name, delivered_at, regexp_split_to_array(csv_text, '\\r?\\n') AS lines
            FROM {table}
        ),
        numbered AS (
            SELECT file_name, delivered_at, header, unnest(lines) AS line,
                   generate_subscripts(lines, 1) AS line_no
            FROM (SELECT *, {_split_csv_fields("lines[1]")} AS header FROM files)
        ),
        body AS (
            SELECT *, [
                if(item IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null'), NULL, item)
                FOR item IN {_split_csv_fields("line")}
            ] AS fields
            FROM numbered WHERE line_no > 1 AND line <> ''
        )
        SELECT file_name, delivered_at, line_no, {", ".join(select_exprs)},
               CASE WHEN (len(fields) = len(header)) IS NOT TRUE THEN 'shape'
                    WHEN {" OR ".join(error_conditions)} THEN 'value' END AS problem
        FROM body
    """


_USER_LINES = _parse_and_validate_lines(
    "user_files",
    LABELLED_USERS_SCHEMA,
    also_bad="fields[list_position(header, 'id')] IS NULL",
)
_EVENT_LINES = _parse_and_validate_lines("session_files", EVENTS_SCHEMA)

DELIVERED_USERS = f"""
    SELECT * EXCLUDE (delivered_at, line_no, problem) FROM ({_USER_LINES}) WHERE problem IS NULL
"""

DELIVERED_EVENTS = f"""
    SELECT * EXCLUDE (delivered_at, line_no, problem) FROM ({_EVENT_LINES}) WHERE problem IS NULL
"""

DELIVERY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, file_name, count(line_no) AS n_lines,
           count(line_no) - count(problem) AS n_accepted,
           count(*) FILTER (problem = 'shape') AS n_bad_shape,
           count(*) FILTER (problem = 'value') AS n_bad_value,
           if(n_lines > 0 AND original <> file_name, original, NULL) AS copy_of
    FROM (
        SELECT file_name,
               first(file_name) OVER (PARTITION BY csv_text ORDER BY delivered_at, file_name)
                   AS original
        FROM {table}
    )
    LEFT JOIN ({lines_query}) USING (file_name)
    GROUP BY file_name, original
    """
    for feed, table, lines_query in (
        ("users", "user_files", _USER_LINES),
        ("events", "session_files", _EVENT_LINES),
    )
)

MERGED_USERS = f"""
    WITH winners AS (
        SELECT {", ".join(LABELLED_USERS_SCHEMA.names)}, file_name AS source_file
        FROM ({_USER_LINES})
        WHERE problem IS NULL AND list_contains({CLASS_NAMES}, country_destination)
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY delivered_at DESC, file_name DESC, line_no DESC
        ) = 1
    )
    SELECT *, id NOT IN (SELECT id FROM train_users) AS is_new FROM winners
    UNION ALL BY NAME
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age), false AS is_new
    FROM train_users ANTI JOIN winners USING (id)
"""

MERGED_CELL_STATISTICS = cell_statistics(
    f"(FROM sessions UNION ALL BY NAME {DELIVERED_EVENTS})"
)
