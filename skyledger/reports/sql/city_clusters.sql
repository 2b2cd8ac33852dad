WITH RECURSIVE links AS MATERIALIZED (SELECT city_id, other_id FROM ({{city_distances}}) WHERE km <= 20),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.city_id, links.other_id FROM reached JOIN links ON links.city_id = reached.other_id
)
SELECT city_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY city_id
