-- uses: event_rows
SELECT date_trunc('hour', event_ts) AS hour_start, platform, count(*) AS purchases,
       count(*) FILTER (amount < 0) AS refunds,
       round(coalesce(sum(amount) FILTER (amount > 0), 0), 2) AS gross_usd,
       round(coalesce(sum(amount), 0), 2) AS net_usd
FROM (SELECT DISTINCT event_seq, event_ts, platform, amount
      FROM event_rows WHERE event_type = 'purchase')
GROUP BY ALL
