"""The change-feed and run-log reports stated in plain SQL, as a second definition.

Each constant is a query over the tables registered as views under their
names (``scripts``, ``script_changes``, ``repair_runs``), written for DuckDB.
It shares nothing with the Spark jobs, which the tests compare against it.
Timestamps keep their time zone; days and hours are taken in UTC.
"""

DEDUPLICATED_CHANGES = """
SELECT DISTINCT change_id, script_id, op, text, author, changed_at, received_at
FROM script_changes
"""

LAST_CHANGE_PER_SCRIPT = """
SELECT script_id, change_id, op, text, author, changed_at, received_at
FROM (SELECT DISTINCT * FROM script_changes)
QUALIFY row_number() OVER (PARTITION BY script_id ORDER BY changed_at DESC, change_id DESC) = 1
"""

CURRENT_SCRIPTS = """
WITH last AS (
    SELECT script_id, op, text, changed_at
    FROM (SELECT DISTINCT change_id, script_id, op, text, changed_at FROM script_changes)
    QUALIFY row_number() OVER (PARTITION BY script_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT s.script_id, s.text, s.updated_at
FROM scripts s ANTI JOIN last USING (script_id)
UNION ALL
SELECT script_id, text, changed_at AS updated_at FROM last WHERE op <> 'D'
"""

SCRIPTS_AS_OF_APRIL_2026 = """
WITH last AS (
    SELECT script_id, op, text, changed_at
    FROM (SELECT DISTINCT change_id, script_id, op, text, changed_at FROM script_changes)
    WHERE changed_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY script_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT s.script_id, s.text, s.updated_at
FROM scripts s ANTI JOIN last USING (script_id)
UNION ALL
SELECT script_id, text, changed_at AS updated_at FROM last WHERE op <> 'D'
"""

LATE_CHANGES = """
WITH c AS (SELECT DISTINCT change_id, script_id, changed_at, received_at FROM script_changes)
SELECT a.change_id,
       a.script_id,
       CAST(floor((epoch_us(a.received_at) - epoch_us(a.changed_at)) / 1000000) AS BIGINT) AS delay_seconds,
       EXISTS (
           SELECT 1 FROM c b
           WHERE b.script_id = a.script_id
             AND (b.changed_at > a.changed_at OR (b.changed_at = a.changed_at AND b.change_id > a.change_id))
             AND b.received_at < a.received_at
       ) AS overtaken
FROM c a
WHERE epoch_us(a.received_at) - epoch_us(a.changed_at) > 3600000000
"""

DAILY_CHANGE_COUNTS = """
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day,
       op,
       count(*) AS changes,
       count(DISTINCT script_id) AS scripts,
       count(DISTINCT author) AS authors
FROM (SELECT DISTINCT change_id, script_id, op, author, changed_at FROM script_changes)
GROUP BY 1, 2
"""

HOURLY_CHANGE_COUNTS = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', changed_at))) AS window_start,
       op,
       count(*) AS changes
FROM (SELECT DISTINCT change_id, op, changed_at FROM script_changes)
GROUP BY 1, 2
"""

MOST_CHANGED_SCRIPTS = """
WITH per AS (
    SELECT script_id,
           count(*) AS changes,
           count(DISTINCT author) AS authors,
           count(*) FILTER (WHERE op = 'D') AS deletes,
           max(changed_at) AS last_changed_at
    FROM (SELECT DISTINCT change_id, script_id, op, author, changed_at FROM script_changes)
    GROUP BY script_id
)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, script_id) AS INTEGER) AS rank,
       script_id, changes, authors, deletes, last_changed_at
FROM per
QUALIFY rank <= 20
"""

AUTHOR_EDIT_SESSIONS = """
WITH c AS (
    SELECT DISTINCT change_id, script_id, author, changed_at FROM script_changes WHERE author IS NOT NULL
),
marked AS (
    SELECT *,
           CASE WHEN lag(changed_at) OVER w IS NULL
                  OR epoch_us(changed_at) - epoch_us(lag(changed_at) OVER w) > 1800000000
                THEN 1 ELSE 0 END AS starts
    FROM c
    WINDOW w AS (PARTITION BY author ORDER BY changed_at, change_id)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY author ORDER BY changed_at, change_id ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT author,
       min(changed_at) AS session_start,
       max(changed_at) AS session_end,
       count(*) AS changes,
       count(DISTINCT script_id) AS scripts
FROM numbered
GROUP BY author, session
"""

RUN_LOG_SUMMARY = """
WITH ok AS (
    SELECT * FROM repair_runs WHERE status = 'succeeded' ORDER BY watermark DESC, run_id DESC LIMIT 1
)
SELECT ok.run_id AS last_ok_run,
       ok.watermark AS last_ok_watermark,
       (SELECT count(*) FROM repair_runs r WHERE r.status = 'failed' AND r.started_at > ok.started_at) AS failed_since,
       (SELECT count(*) FROM repair_runs WHERE status = 'running') AS running,
       (SELECT count(DISTINCT change_id) FROM script_changes c WHERE c.received_at > ok.watermark) AS pending_changes
FROM ok
"""
