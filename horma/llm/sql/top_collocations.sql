WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w
    FROM (SELECT lang, unnest(regexp_split_to_array(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)),
counts AS (
    SELECT lang, phrase, words, count(*) AS f
    FROM (SELECT lang, words, unnest([array_to_string(w[i:i + words - 1], ' ')
                                      FOR i IN range(1, len(w) - words + 2)]) AS phrase
          FROM pieces, range(1, 4) AS lengths(words))
    GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE words = 1 GROUP BY lang),
cuts AS (
    SELECT lang, phrase, f AS a, k,
           array_to_string(string_split(phrase, ' ')[1:k], ' ') AS head,
           array_to_string(string_split(phrase, ' ')[k + 1:words], ' ') AS rest
    FROM counts, range(1, 3) AS places(k) WHERE k < words AND f >= 10),
scored AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, rest.f AS r,
           (1000000::HUGEINT * a * a // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.phrase = cuts.head
    JOIN counts AS rest ON rest.lang = cuts.lang AND rest.phrase = cuts.rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1),
around AS (SELECT lang, unnest([head, rest]) AS phrase, a FROM cuts)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
WHERE NOT EXISTS (FROM around WHERE around.lang = scored.lang AND around.phrase = scored.phrase
                                AND 100 * around.a >= 50 * scored.a)
QUALIFY rank <= 2000
