-- uses: log_lines
SELECT frame, count_estimate, (sum(count_estimate) OVER ())::BIGINT AS total_frames
FROM (SELECT text[5:] AS frame, count(*) AS count_estimate
      FROM log_lines WHERE starts_with(text, chr(9) || 'at ') GROUP BY frame)
QUALIFY 200 * count_estimate >= total_frames
