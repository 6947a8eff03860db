"""Reference SQL (DuckDB dialect) for the news queries that need no HTML
parsing, over views named after the input tables."""

CRAWL_FAILURES_SQL = """
WITH rows AS (
  SELECT 'archive' AS source, fetch_id, crawl_id, strftime(dt, '%Y-%m-%d') AS target,
         fetched_at, status, body, error FROM archive_pages
  UNION ALL
  SELECT 'article', fetch_id, crawl_id, url, fetched_at, status, body, error FROM article_pages
)
SELECT f.source, f.fetch_id, f.crawl_id, f.target, f.fetched_at, f.status, f.error,
       EXISTS (SELECT 1 FROM rows s WHERE s.source = f.source AND s.target = f.target
               AND s.fetched_at > f.fetched_at AND s.status = 200 AND s.body IS NOT NULL) AS retried
FROM rows f
WHERE f.status IS NULL OR f.status <> 200 OR f.body IS NULL
"""

ARCHIVE_COVERAGE_SQL = """
WITH ranges AS (SELECT crawl_id, min(dt) AS s, max(dt) AS e FROM archive_pages GROUP BY crawl_id),
days AS (SELECT crawl_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS Dt FROM ranges)
SELECT d.crawl_id, d.Dt,
       'https://markets-daily.example/archivelist/year-' || year(d.Dt) || ',month-' || month(d.Dt)
       || ',starttime-' || (39448 + datediff('day', DATE '2008-01-01', d.Dt)) || '.cms' AS url,
       (SELECT count(*) FROM archive_pages a WHERE a.crawl_id = d.crawl_id AND a.dt = d.Dt) AS n_fetches,
       EXISTS (SELECT 1 FROM archive_pages a WHERE a.crawl_id = d.crawl_id AND a.dt = d.Dt
               AND a.status = 200 AND a.body IS NOT NULL) AS fetched_ok
FROM days d
"""

ARCHIVE_CALENDAR_SQL = """
WITH ranges AS (SELECT crawl_id, min(dt) AS s, max(dt) AS e FROM archive_pages GROUP BY crawl_id),
days AS (SELECT crawl_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS Dt FROM ranges)
SELECT crawl_id, Dt,
       'https://markets-daily.example/archivelist/year-' || year(Dt) || ',month-' || month(Dt)
       || ',starttime-' || (39448 + datediff('day', DATE '2008-01-01', Dt)) || '.cms' AS url
FROM days
"""

ARCHIVE_URLS_SQL = """
SELECT fetch_id, dt, CAST(39448 + datediff('day', DATE '2008-01-01', dt) AS INTEGER) AS serial,
       'https://markets-daily.example/archivelist/year-' || year(dt) || ',month-' || month(dt)
       || ',starttime-' || (39448 + datediff('day', DATE '2008-01-01', dt)) || '.cms' AS url
FROM archive_pages
"""
