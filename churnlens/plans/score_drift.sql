-- Bin shares (ten bins of width 0.1) of consecutive write-backs and their difference.
WITH w AS (SELECT DISTINCT customer_id, created_at, churn_proba FROM score_log),
snap AS (SELECT created_at, count(*) AS n, lead(created_at) OVER (ORDER BY created_at) AS next_at FROM w GROUP BY created_at),
bins AS (SELECT range::INTEGER AS bin FROM range(10)),
counts AS (SELECT created_at, least(floor(churn_proba * 10), 9)::INTEGER AS bin, count(*) AS c FROM w GROUP BY ALL)
SELECT s.created_at AS before_created_at, s.next_at AS after_created_at, b.bin,
       coalesce(cb.c, 0) / s.n::DOUBLE AS share_before,
       coalesce(ca.c, 0) / sa.n::DOUBLE AS share_after,
       coalesce(ca.c, 0) / sa.n::DOUBLE - coalesce(cb.c, 0) / s.n::DOUBLE AS share_diff
FROM snap s
JOIN snap sa ON sa.created_at = s.next_at
CROSS JOIN bins b
LEFT JOIN counts cb ON cb.created_at = s.created_at AND cb.bin = b.bin
LEFT JOIN counts ca ON ca.created_at = s.next_at AND ca.bin = b.bin
