WITH temps AS (SELECT temp_celsius AS t FROM weather_fact WHERE isfinite(temp_celsius)),
span AS (
    SELECT min(t) - if(min(t) = max(t), 0.5, 0) AS low,
           max(t) + if(min(t) = max(t), 0.5, 0) AS high,
           avg(t) AS mean_temp
    FROM temps
    HAVING count(*) > 0
),
bins AS (
    SELECT bin::INT AS bin, mean_temp,
           bin * ((high - low) / 20) + low AS bin_start,
           if(bin = 19, high, (bin + 1) * ((high - low) / 20) + low) AS bin_end
    FROM (SELECT *, unnest(range(20)) AS bin FROM span)
)
SELECT bin, bin_start, bin_end,
       (SELECT count(*) FROM temps WHERE t >= bin_start AND (t < bin_end OR bin = 19)) AS readings,
       mean_temp
FROM bins
