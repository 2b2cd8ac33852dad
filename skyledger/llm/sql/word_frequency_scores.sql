-- Each text's log10 probability under add-one token frequencies of the documents in a table `training`.
WITH tokens AS (
    SELECT doc_id, unnest(list_append(words, '')) AS token FROM ({{lowered_words}})
), counts AS (
    SELECT token, count(*) AS seen FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token
)
SELECT doc_id,
    count(*) AS n_tokens,
    count(seen) AS n_known,
    (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id
