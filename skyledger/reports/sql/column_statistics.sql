WITH numbers AS (
    SELECT COLUMNS('id$|itude$|celsius$|hpa$|percent$|mps$|deg$|meters$|mm$|unix$|sec$')::DOUBLE,
           epoch_us(COLUMNS('datetime$|loaded_at')) / 1e6
    FROM ({{facts}})
)
SELECT column_name, unnest(figures)
FROM (
    UNPIVOT (
        SELECT {'n': count(COLUMNS(*)), 'mean': avg(COLUMNS(*)), 'std': stddev_samp(COLUMNS(*)),
                'min_value': min(COLUMNS(*)), 'q25': quantile_cont(COLUMNS(*), 0.25),
                'q50': quantile_cont(COLUMNS(*), 0.5), 'q75': quantile_cont(COLUMNS(*), 0.75),
                'max_value': max(COLUMNS(*))}
        FROM numbers
    ) ON COLUMNS(*) INTO NAME column_name VALUE figures
)
