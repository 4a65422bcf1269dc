WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )) AS split(piece)
), starts AS (
    SELECT lang, unnest(list_transform(words, lambda word, place: words[place:place + 4])) AS words
    FROM pieces
), frequent AS (
    SELECT lang, words[1:size] AS words, count(*) AS uses
    FROM starts, range(1, 6) AS sizes(size)
    WHERE size <= len(words)
    GROUP BY ALL
    HAVING count(*) >= 100
), totals AS (
    SELECT lang, count(*) AS n FROM starts GROUP BY lang
), subsumed AS (
    SELECT DISTINCT lang, words[first:last] AS words, uses
    FROM frequent, range(1, 6) AS firsts(first), range(1, 6) AS lasts(last)
    WHERE first > 1 OR last < len(frequent.words)
), cuts AS MATERIALIZED (
    SELECT lang, array_to_string(words, ' ') AS phrase, uses AS a, cut,
        words[1:cut] AS head, words[cut + 1:] AS tail
    FROM (FROM frequent ANTI JOIN subsumed USING (lang, words, uses)), range(1, 5) AS places(cut)
    WHERE cut < len(words)
), scored AS (
    SELECT lang, phrase, a, l, r, n, (1000 * a::HUGEINT * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN (SELECT lang, words AS head, uses AS l FROM frequent) USING (lang, head)
    JOIN (SELECT lang, words AS tail, uses AS r FROM frequent) USING (lang, tail)
    JOIN totals USING (lang)
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
