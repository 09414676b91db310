-- From texts(text, collapse, ...) to docs(doc, ..., tokens) and occurrences(doc, token, hash).
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, *,
        CASE WHEN regexp_full_match(text, '[ \t-\r]+') THEN []
            ELSE string_split(
                rtrim(CASE WHEN collapse THEN regexp_replace(lower(text), '[ \t-\r]+', ' ', 'g')
                    ELSE regexp_replace(lower(text), '[\t-\r]', ' ', 'g') END, ' '), ' ') END AS tokens
    FROM texts
),
words AS MATERIALIZED (SELECT doc, unnest(tokens) AS token FROM docs),
-- MurmurHash3 x86_32 with seed 42: little-endian blocks of four bytes, the last padded with zeros.
padded AS (SELECT DISTINCT token, strlen(token) AS n, hex(encode(token)) || '00000000' AS digits FROM words),
blocks AS (
    SELECT token, n,
        range(n // 4 + 1)
            .list_transform(lambda i: digits[8 * i + 1:8 * i + 8])
            .list_transform(lambda b: ('0x' || b[7:8] || b[5:6] || b[3:4] || b[1:2])::UBIGINT)
            .list_transform(lambda k: k * 3432918353::UBIGINT % 4294967296::UBIGINT)
            .list_transform(lambda k: ((k << 15) | (k >> 17)) % 4294967296 * 461845907 % 4294967296) AS mixed
    FROM padded
),
hashes AS MATERIALIZED (
    SELECT token,
        list_reduce(
            list_prepend(42::UBIGINT, mixed[:-2]),
            lambda h, k: (((xor(h, k) << 13) | (xor(h, k) >> 19)) % 4294967296 * 5 + 3864292196) % 4294967296
        ) AS body,
        xor(xor(body, mixed[-1]), n::UBIGINT) AS h0,
        xor(h0, h0 >> 16) * 2246822507 % 4294967296 AS h1,
        xor(h1, h1 >> 13) * 3266489909 % 4294967296 AS h2,
        xor(h2, h2 >> 16)::BIGINT AS hash
    FROM blocks
),
occurrences AS MATERIALIZED (SELECT doc, token, hash FROM words JOIN hashes USING (token))
