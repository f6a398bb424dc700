"""Shared SQL fragments for the DuckDB reference queries."""


def pieces(text_expr: str, separator: str = " ") -> str:
    """Return SQL that splits ``text_expr`` on ``separator``, dropping trailing empty strings."""
    trimmed = f"rtrim({text_expr}, '{separator}')"
    return (
        f"CASE WHEN {text_expr} = '' THEN [''] WHEN {trimmed} = '' THEN [] "
        f"ELSE string_split({trimmed}, '{separator}') END"
    )


def utc(ts_expr: str) -> str:
    """Return SQL that converts ``ts_expr`` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({ts_expr}))"


def interval_start(ts_expr: str, width_us: int) -> str:
    """Return SQL that floors ``ts_expr`` to the start of its interval, in epoch microseconds."""
    return f"(epoch_us({ts_expr}) - (epoch_us({ts_expr}) % {width_us} + {width_us}) % {width_us})"


def in_windows(relation: str, ts_expr: str, duration_s: int, slide_s: int) -> str:
    """Return a subquery that emits each row of ``relation`` once per sliding window it falls in."""
    duration_us = duration_s * 1_000_000
    slide_us = slide_s * 1_000_000
    return f"""(
        SELECT *, make_timestamp(first_us) AS window_start,
               make_timestamp(first_us + {duration_us}) AS window_end
        FROM (SELECT *, {interval_start(ts_expr, slide_us)}
                        - unnest(range({duration_us // slide_us + 1})) * {slide_us} AS first_us
              FROM {relation})
        WHERE epoch_us({ts_expr}) < first_us + {duration_us})"""


def address(ip_expr: str) -> str:
    """Return SQL that converts an IPv4 address to an integer, or null if it is invalid."""
    octets = [
        f"try_cast(split_part({ip_expr}, '.', {position}) AS BIGINT)"
        for position in (1, 2, 3, 4)
    ]
    return rf"""CASE WHEN regexp_full_match({ip_expr}, '[0-9]{{1,3}}(\.[0-9]{{1,3}}){{3}}')
                      AND greatest({", ".join(octets)}) <= 255
        THEN (({octets[0]} * 256 + {octets[1]}) * 256 + {octets[2]}) * 256 + {octets[3]} END"""


FILE_LINES = r"""(
    SELECT file_id, unnest(range(1, len(lines) + 1)) AS line_no,
           rtrim(unnest(lines), chr(13) || chr(10)) AS line, strlen(unnest(lines)) AS n_bytes
    FROM (SELECT file_id, regexp_extract_all(content, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS lines
          FROM text_files))"""

FILE_WORDS = (
    f"(SELECT file_id, line_no, unnest({pieces('line')}) AS word FROM {FILE_LINES})"
)

MESSAGE_WORDS = f"""(
    SELECT * EXCLUDE (payload), unnest({pieces("payload")}) AS word FROM word_messages)"""

ARRIVAL_WINDOW_WORDS = in_windows(MESSAGE_WORDS, "arrived_at", 9, 3)
EVENT_WINDOW_WORDS = in_windows(MESSAGE_WORDS, "ts", 600, 240)

ORDER_ROWS = r"""(
    SELECT *, CASE WHEN regexp_full_match(trimmed, '[+-]?[0-9]+')
                   THEN try_cast(trimmed AS INTEGER) END AS quantity
    FROM (SELECT *, regexp_replace(payload, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed
          FROM order_messages))"""

DISTINCT_ORDERS = f"(SELECT DISTINCT * FROM {ORDER_ROWS} WHERE quantity IS NOT NULL)"

SCORED_RECORDS = f"""(
    SELECT topic_partition, msg_offset, count(word) AS n_words, count(weight) AS n_matched,
           coalesce(sum(weight), 0)::BIGINT AS score
    FROM (SELECT topic_partition, msg_offset,
                 unnest(list_append({pieces("payload")}, NULL)) AS word
          FROM (SELECT DISTINCT * FROM word_messages))
    LEFT JOIN word_rules USING (word)
    GROUP BY ALL)"""

JSON_LINES = """(
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\\s*[{]')
                   THEN line END AS object
    FROM user_json_lines)"""

CHECKED_USER_LINES = f"""(
    SELECT *, CASE WHEN object IS NULL THEN 'not_object'
                   WHEN json_type(object, '$.name') NOT IN ('VARCHAR', 'NULL') THEN 'bad_name'
                   WHEN json_type(object, '$.age') <> 'NULL' AND age IS NULL THEN 'bad_age'
              END AS reason
    FROM (SELECT *, json_extract_string(object, '$.name') AS name,
                 CASE WHEN json_type(object, '$.age') IN ('BIGINT', 'UBIGINT')
                      THEN try_cast(json_extract_string(object, '$.age') AS BIGINT) END AS age
          FROM {JSON_LINES}))"""

JSON_USERS = f"(SELECT name, age FROM {CHECKED_USER_LINES} WHERE reason IS NULL)"
STORED_USERS = "(SELECT name, age::BIGINT AS age FROM app_users)"
MEAN_AGE = "coalesce(sum(age)::DOUBLE / count(age), 'NaN'::DOUBLE)"
