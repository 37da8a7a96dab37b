"""DuckDB reference queries for :mod:`tallylog.plans.changelogs`."""

COUNT_VALUE = (
    "CAST(CAST(if(octet_length(msg_value) = 8, msg_value, NULL) AS BIT) AS BIGINT)"
)
IS_COUNT_OR_DELETE = "(msg_value IS NULL OR octet_length(msg_value) = 8)"

_IS_LATEST = "row_number() OVER (PARTITION BY store, msg_key ORDER BY seq DESC, part_no DESC) = 1"

_RENAME_CHAIN_CTES = """
steps AS (
    SELECT DISTINCT store, store AS name, 0 AS hops FROM store_changelog
    UNION ALL
    SELECT store, new_name, hops + 1 FROM steps JOIN store_renames ON name = old_name
    WHERE hops <= (SELECT count(*) FROM store_renames)),
ends AS (
    SELECT store, name AS final_name, hops FROM steps ANTI JOIN store_renames ON name = old_name)"""

_BACKUP_OFFSET_CTES = """
marks AS (SELECT store, part_no, max(upto_seq) AS mark FROM store_backup GROUP BY ALL),
marked AS (
    SELECT * FROM store_changelog LEFT JOIN marks USING (store, part_no)
    WHERE store IN (SELECT store FROM store_backup))"""

RENAMED = """
renamed AS (
    SELECT coalesce(new_name, c.store) AS store, c.store AS old_store,
           part_no, seq, ts, msg_key, msg_value
    FROM store_changelog c LEFT JOIN store_renames ON c.store = old_name AND reason = 'named')"""

MIGRATED_CHANGELOG = f"""
WITH {RENAMED} SELECT * EXCLUDE (msg_value), hex(msg_value) AS value_hex FROM renamed"""

REBUILT_STORES = f"""
SELECT store, msg_key, hex(msg_value) AS value_hex, seq FROM store_changelog
QUALIFY {_IS_LATEST} AND msg_value IS NOT NULL"""

STORES_AT_CUTOFF = f"""
SELECT store, msg_key, hex(msg_value) AS value_hex, seq
FROM (SELECT * FROM store_changelog
      QUALIFY max(ts) OVER (PARTITION BY store, part_no ORDER BY seq)
              < TIMESTAMPTZ '2024-02-20 12:00:00+00')
QUALIFY {_IS_LATEST} AND msg_value IS NOT NULL"""

COMPACTED_CHANGELOG = f"""
SELECT store, part_no, seq, ts, msg_key, hex(msg_value) AS value_hex
FROM (SELECT DISTINCT * FROM store_changelog)
QUALIFY {_IS_LATEST} OR ts >= TIMESTAMPTZ '2024-02-27 00:00:00+00'"""

RESTORED_STORES = f"""
WITH {_BACKUP_OFFSET_CTES},
applied AS (
    SELECT * FROM marked WHERE mark IS NULL OR seq > mark
    QUALIFY row_number() OVER (PARTITION BY store, part_no, msg_key ORDER BY seq DESC) = 1)
SELECT store, part_no, msg_key, hex(msg_value) AS value_hex, 'changelog' AS origin
FROM applied WHERE msg_value IS NOT NULL
UNION ALL
SELECT store, part_no, msg_key, hex(msg_value), 'backup'
FROM store_backup JOIN marks USING (store, part_no)
ANTI JOIN applied USING (store, part_no, msg_key)
WHERE mark IS NOT NULL"""

BACKUP_DIFFERENCES = f"""
WITH {_BACKUP_OFFSET_CTES},
expected AS (
    SELECT * FROM marked WHERE mark IS NULL OR seq <= mark
    QUALIFY row_number() OVER (PARTITION BY store, part_no, msg_key ORDER BY seq DESC) = 1
        AND msg_value IS NOT NULL)
SELECT store, part_no, msg_key,
       CASE WHEN b.msg_value IS NULL THEN 'missing' WHEN e.msg_value IS NULL THEN 'extra'
            ELSE 'changed' END AS status,
       hex(e.msg_value) AS expected_hex, hex(b.msg_value) AS backup_hex
FROM expected e FULL JOIN store_backup b USING (store, part_no, msg_key)
WHERE e.msg_value IS DISTINCT FROM b.msg_value"""

STORE_INVENTORY = f"""
WITH records AS (
    SELECT *, {_IS_LATEST} AND msg_value IS NOT NULL AS live
    FROM (SELECT DISTINCT * FROM store_changelog))
SELECT store,
       CASE WHEN NOT starts_with(store, 'auto-') THEN 'explicit'
            WHEN store IN (SELECT old_name FROM store_renames WHERE reason = 'named') THEN 'planned'
            ELSE 'orphaned' END AS status,
       count(*) AS records, count(*) - count(msg_value) AS deletes,
       count(*) FILTER (live) AS live_keys,
       CAST(sum(if(live, strlen(msg_key) + octet_length(msg_value), 0)) AS BIGINT) AS live_bytes,
       max(ts) AS last_ts
FROM records GROUP BY store"""

STORE_LINEAGE = f"""
WITH RECURSIVE {_RENAME_CHAIN_CTES},
live AS ({REBUILT_STORES}),
seen_later AS (
    SELECT DISTINCT s.store, c.msg_key
    FROM steps s JOIN store_changelog c ON c.store = s.name AND s.hops > 0),
stranded AS (
    SELECT store FROM live SEMI JOIN seen_later USING (store)
    ANTI JOIN seen_later same_key USING (store, msg_key))
SELECT s.store, final_name, e.hops,
       (SELECT count(*) FROM live WHERE live.store = s.store) AS live_keys,
       CASE WHEN final_name IS NOT NULL
            THEN (SELECT count(*) FROM stranded WHERE stranded.store = s.store) END AS stranded_keys
FROM steps s LEFT JOIN ends e USING (store) WHERE s.hops = 0"""

RECOVERED_COUNTS = f"""
WITH RECURSIVE {_RENAME_CHAIN_CTES},
counts AS (
    SELECT store, msg_key, {COUNT_VALUE} AS n FROM store_changelog
    WHERE starts_with(store, 'auto-count-') AND {IS_COUNT_OR_DELETE}
    QUALIFY {_IS_LATEST} AND msg_value IS NOT NULL)
SELECT final_name, msg_key, CAST(sum(n) AS BIGINT) AS n, CAST(count(*) AS INT) AS generations
FROM counts JOIN ends USING (store) GROUP BY final_name, msg_key"""

REPARTITIONED_CHANGELOG = """
WITH keys AS (
    SELECT msg_key, hex(encode(msg_key)) AS digits,
           [('0x' || digits[2 * (i // 8) + 1:2 * (i // 8) + 2])::BIGINT >> (i % 8) & 1
            FOR i IN range(4 * length(digits))] AS bits
    FROM (SELECT DISTINCT msg_key FROM store_changelog)),
placed AS (
    SELECT msg_key, xor(4294967295, list_reduce(list_prepend(4294967295::BIGINT, bits),
        lambda crc, b: xor(crc >> 1, 3988292384 * (xor(crc, b) & 1)))) % 32 AS new_part
    FROM keys)
SELECT store, new_part AS part_no,
       row_number() OVER (PARTITION BY store, new_part ORDER BY c.seq, c.part_no) - 1 AS seq,
       c.part_no AS old_part_no, c.seq AS old_seq, ts, msg_key, hex(msg_value) AS value_hex
FROM (SELECT DISTINCT * FROM store_changelog) c JOIN placed USING (msg_key)"""
