"""What some corpus jobs compute, stated once more as plain DuckDB SQL over the input tables.

The statements favour clarity over speed and share no method with the operators. The tests compare the two.
"""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TERM = rf"unnest(regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS folded FROM documents)
WINDOW copies AS (PARTITION BY folded)
"""

BENCHMARK_MATCHES = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERM} FROM documents) GROUP BY ALL
), lengths AS (
    SELECT doc_id, sum(tf)::BIGINT AS n FROM postings GROUP BY ALL
), norms AS (
    SELECT doc_id, 100 - 90 + 90 * n * count(*) OVER () // (sum(n) OVER ())::BIGINT AS norm FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings GROUP BY term
), asked AS (
    SELECT DISTINCT item_id, {_TERM} FROM benchmark
), scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM asked JOIN postings USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

# A state is the initial of the last role in the repaired conversation, and ^ before the first. ``best`` works back from
# the end, and holds the cheapest repair of the turns from ``place`` on for each state.
CONVERSATION_FAULTS = r"""
WITH RECURSIVE turns AS (
    SELECT *, row_number() OVER in_order AS place, lead(role) OVER in_order AS next_role
    FROM (SELECT conv_id, turn::BIGINT AS turn, coalesce(role, '') AS role, coalesce(text, '') AS text
          FROM conversations)
    WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, text)
), judged AS MATERIALIZED (
    SELECT *, CASE WHEN NOT regexp_matches(text, '[^\x20\x09-\x0D]') THEN 'blank'
                   WHEN place > min(place) OVER (PARTITION BY conv_id, role, text) THEN 'duplicate'
                   WHEN NOT regexp_matches(text, '[.!?][\x20\x09-\x0D]*$') THEN 'truncated'
                   ELSE 'none' END AS fault
    FROM turns
), counts AS (
    SELECT conv_id, coalesce(max(turn) - min(turn) + 1 - count(DISTINCT turn), 0) AS gaps,
           count(*) FILTER (fault = 'blank') AS blank, count(*) FILTER (fault = 'duplicate') AS duplicate,
           count(*) FILTER (fault = 'truncated') AS truncated,
           count(*) FILTER (left(role, 1) || left(next_role, 1) NOT IN ('su', 'ua', 'au')) AS illegal
    FROM judged GROUP BY conv_id
), due (state, due_role) AS (
    VALUES ('^', 'user'), ('s', 'user'), ('u', 'assistant'), ('a', 'user')
), inserts (start, state, cost, audit, lines) AS (
    SELECT state, state, 0::BIGINT, '', '' FROM due
    UNION ALL
    SELECT start, left(due_role, 1), cost + 2, audit || 'I', lines || chr(10) || due_role || ':'
    FROM inserts JOIN due USING (state) WHERE length(audit) < 2
), edits (conv_id, place, state, reached, cost, audit, lines) AS (
    SELECT conv_id, place, state, state, 3, 'D', '' FROM judged, due
    UNION ALL
    SELECT conv_id, place, state, left(role, 1), (fault = 'truncated')::INT, 'K', chr(10) || role || ':' || text
    FROM judged, due WHERE fault IN ('none', 'truncated') AND state || left(role, 1) IN ('^s', '^u', 'su', 'ua', 'au')
    UNION ALL
    SELECT conv_id, place, state, left(due_role, 1), 2 + (fault = 'truncated')::INT, 'R',
           chr(10) || due_role || ':' || text
    FROM judged, due WHERE fault IN ('none', 'truncated')
), steps AS MATERIALIZED (
    SELECT conv_id, place, start, reached, i.cost + e.cost AS cost, i.audit || e.audit AS audit,
           i.lines || e.lines AS lines
    FROM inserts AS i JOIN edits AS e USING (state)
), best (conv_id, place, state, repair) AS (
    SELECT conv_id, place, start, min(struct_pack(cost, audit, lines))
    FROM (SELECT conv_id, count(*) + 1 AS place FROM judged GROUP BY conv_id), inserts
    WHERE state IN ('^', 'a') GROUP BY ALL
    UNION ALL
    SELECT s.conv_id, s.place, start,
           min({cost: cost + repair.cost, audit: audit || repair.audit, lines: lines || repair.lines})
    FROM steps AS s JOIN best AS b ON s.conv_id = b.conv_id AND s.place + 1 = b.place AND reached = b.state
    GROUP BY ALL
)
SELECT counts.*, repair.cost, repair.audit, sha256(repair.lines[2:]) AS repaired_sha256
FROM counts JOIN best USING (conv_id) WHERE place = 1 AND state = '^'
"""
