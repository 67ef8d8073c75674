-- uses: session_rows
SELECT player_id,
       if(row_number() OVER (ORDER BY md5('42:arms:' || player_id)) <= count(*) OVER () // 2,
          'treatment', 'control') AS arm,
       count(*) AS sessions
FROM session_rows WHERE player_id IS NOT NULL GROUP BY player_id
