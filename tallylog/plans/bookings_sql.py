"""DuckDB reference queries for :mod:`tallylog.plans.bookings`."""

_TOKEN_PATTERN = r"""(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[A-Za-z_$][\w$]*\s*:|[^"''A-Za-z_$]+|."""


def decode_utf8(blob: str) -> str:
    """Build an expression that decodes UTF-8, with U+FFFD for each maximal invalid sequence."""
    continuation = "[89AB]."
    three_byte_prefix = f"(?:E0[AB].|ED[89].|E[1-9ABCEF]{continuation})"
    four_byte_prefix = f"(?:F0[9AB].|F48.|F[123]{continuation})"
    pattern = f"(?:C[2-9A-F]|D.){continuation}|{three_byte_prefix}(?:{continuation})?|{four_byte_prefix}(?:{continuation}){{0,2}}|.."
    return f"""coalesce(try(decode({blob})), array_to_string(list_transform(
        regexp_extract_all(hex({blob}), '{pattern}'),
        lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533))), ''))"""


def build_parse_query(table: str, text_expr: str = "msg_value") -> str:
    """Build a query that adds ``names``, ``reason`` and the parsed booking fields to each row.

    DuckDB only parses standard JSON, so single-quoted strings and unquoted field names are
    normalized first.
    """

    def get_last_value(name: str) -> str:
        return f"list_reverse(texts)[list_position(list_reverse(names), '{name}')]"

    return rf"""
    WITH texts AS (SELECT *, {text_expr} AS text FROM {table}),
    standard AS (
        SELECT *, if(json_valid(text), text, array_to_string(list_transform(
            regexp_extract_all(text, '{_TOKEN_PATTERN}'),
            lambda token: CASE
                WHEN token LIKE '''%''' THEN '"' || array_to_string(list_transform(
                    regexp_extract_all(token[2:-2], '(?s)\\.|.'),
                    lambda c: CASE c WHEN '"' THEN '\"' WHEN '\''' THEN '''' ELSE c END), '') || '"'
                ELSE regexp_replace(token, '^([A-Za-z_$][\w$]*)\s*:$', '"\1":')
            END), '')) AS rewritten
        FROM texts),
    objects AS (
        SELECT *, CASE WHEN json_valid(rewritten) AND regexp_matches(rewritten, '^\s*\{{')
                       THEN rewritten END AS object
        FROM standard),
    members AS (
        SELECT *, json_keys(object) AS names, json_extract_string(object, '$.*') AS texts,
               {get_last_value("numberOfTires")} AS tires, try_cast(tires AS DOUBLE) AS number
        FROM objects),
    judged AS (
        SELECT *, CASE WHEN text IS NULL THEN 'no_value'
                       WHEN regexp_full_match(text, '[ \t\r\n]*') THEN 'blank'
                       WHEN object IS NULL THEN 'not_object'
                       WHEN tires IS NULL OR try_cast(number AS INT) = number THEN NULL
                       ELSE 'bad_tires' END AS reason
        FROM members)
    SELECT * EXCLUDE (text, rewritten, object, texts, tires, number),
           if(reason IS NULL, {get_last_value("deliveryId")}, NULL) AS delivery_id,
           if(reason IS NULL, {get_last_value("truckId")}, NULL) AS truck_id,
           if(reason IS NULL, try_cast(number AS INT), NULL) AS number_of_tires,
           if(reason IS NULL, {get_last_value("destination")}, NULL) AS destination,
           if(reason IS NULL, {get_last_value("item")}, NULL) AS item
    FROM judged"""


def utc_day(ts: str) -> str:
    """Build an expression for a timestamp's UTC date, regardless of the connection's time zone."""
    return f"CAST(make_timestamp(epoch_us({ts})) AS DATE)"


def _json_member(name: str, column: str) -> str:
    return rf"""'"{name}":"' || array_to_string(list_transform(
        regexp_extract_all({column}, '(?s).'),
        lambda c: CASE
            WHEN c IN ('"', '\') THEN '\' || c
            WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || 'btn fr'[unicode(c) - 7]
            WHEN unicode(c) < 32 OR unicode(c) IN (8232, 8233) OR c IN ('<', '>', '&', '=', '''')
                THEN '\' || printf('u%04x', unicode(c))
            ELSE c
        END), '') || '"'"""


BOOKINGS = f"""
parsed AS ({build_parse_query("booking_log")}),
bookings AS (SELECT * FROM parsed WHERE reason IS NULL)"""

TYPED_BOOKINGS = f"""
WITH {BOOKINGS}
SELECT part_no, seq, ts, delivery_id, truck_id, number_of_tires, destination, item FROM bookings"""

REJECTED_BOOKINGS = f"""
WITH {BOOKINGS}
SELECT part_no, seq, ts, msg_key, msg_value, reason FROM parsed WHERE reason IS NOT NULL"""

PAYLOAD = f"""'{{' || concat_ws(',',
    {_json_member("deliveryId", "delivery_id")},
    {_json_member("truckId", "truck_id")},
    '"numberOfTires":' || number_of_tires,
    {_json_member("destination", "destination")},
    {_json_member("item", "item")}) || '}}'"""

REKEYED_BOOKINGS = f"""
WITH {BOOKINGS}
SELECT part_no, seq, ts, delivery_id AS msg_key, if(reason IS NULL, {PAYLOAD}, NULL) AS payload
FROM parsed WHERE reason IS NULL OR reason = 'no_value'"""

FIELD_PROFILE = f"""
WITH {BOOKINGS}
SELECT field,
       field IN ('deliveryId', 'truckId', 'numberOfTires', 'destination', 'item') AS declared,
       count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT unnest(list_distinct(names)) AS field, ts FROM bookings)
GROUP BY field"""

ARCHIVE_SUMMARY = f"""
SELECT {utc_day("ts")} AS day, part_no,
       count(*) AS n_rows, min(seq) AS min_seq, max(seq) AS max_seq,
       count(*) - count(msg_key) AS null_keys, count(*) - count(msg_value) AS null_values,
       CAST(coalesce(sum(strlen(msg_value)), 0) AS BIGINT) AS value_bytes
FROM booking_log GROUP BY ALL"""
