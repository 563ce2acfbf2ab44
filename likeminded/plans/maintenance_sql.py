"""DuckDB reference queries for the table maintenance jobs."""

from likeminded.plans.inputs_sql import (
    LATEST_EVENTS,
    MATRIX,
    MOVIE_GENRES,
    all_pairs_sql,
    top_recommendations_sql,
)

_LINE_TEXT = r"regexp_replace(regexp_replace(raw_line, '^\x{FEFF}', ''), '\r$', '')"

RATING_LINE_STATUS = rf"""(
    SELECT *,
        CASE WHEN coalesce(trim(text, ' '), '') = '' OR text = 'userId,movieId,rating,timestamp'
             THEN 'skipped'
             WHEN len(f) <> 4 THEN 'field_count'
             WHEN NOT regexp_full_match(f[1] || ',' || f[2], '\d{{1,18}},\d{{1,18}}') THEN 'bad_id'
             WHEN NOT regexp_full_match(f[3], '\d+(\.[05]0*)?')
               OR coalesce(try_cast(f[3] AS DOUBLE), 0) NOT BETWEEN 0.5 AND 5 THEN 'bad_rating'
             WHEN NOT regexp_full_match(f[4], '\d{{1,10}}') THEN 'bad_time'
             ELSE 'ok' END AS status
    FROM (SELECT *, [regexp_replace(trim(piece, ' '), '(?s)^"(.*)"$', '\1')
                     FOR piece IN string_split(text, ',')] AS f
          FROM (SELECT *, {_LINE_TEXT} AS text FROM rating_lines)))"""

INGEST_RATING_FILES = f"""
    SELECT line_id, status, ok[1]::BIGINT AS user_id, ok[2]::BIGINT AS movie_id,
           ok[3]::DOUBLE AS rating, ok[4]::BIGINT AS rated_at
    FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS ok FROM {RATING_LINE_STATUS})
    WHERE status <> 'skipped'"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'

UPSERT_MOVIE_CATALOG = f"""
    WITH fields AS (
        SELECT line_id,
               [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN [regexp_extract({_LINE_TEXT}, pattern, 1),
                              regexp_extract({_LINE_TEXT}, pattern, 2),
                              regexp_extract({_LINE_TEXT}, pattern, 3)]] AS f
        FROM (SELECT *, '^{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}$' AS pattern FROM movie_lines)),
    good AS (
        SELECT try_cast(f[1] AS BIGINT) AS movie_id, f[2] AS title, nullif(f[3], '') AS genres
        FROM fields WHERE regexp_full_match(f[1], '[0-9]{{1,18}}') AND f[2] <> ''
        QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1)
    SELECT good.*,
           CASE WHEN old.movie_id IS NULL THEN 'inserted'
                WHEN good.title IS DISTINCT FROM old.title
                  OR good.genres IS DISTINCT FROM old.genres THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM good LEFT JOIN movies old ON old.movie_id = good.movie_id
    UNION ALL
    SELECT *, 'unchanged' FROM movies ANTI JOIN good USING (movie_id)"""

PUBLISH_MOVIE_CATALOG = rf"""
    SELECT movie_id, nullif(trim(IF(dated, left(text, -6), text), ' '), '') AS name,
           IF(dated, text[-5:-2], NULL)::INT AS release_year,
           coalesce(genre_list, []) AS genre_list, imdb_id, tmdb_id
    FROM (SELECT movie_id, trim(title, ' ') AS text, regexp_matches(text, '\(\d{{4}}\)$') AS dated
          FROM movies)
    LEFT JOIN (SELECT movie_id, list(genre ORDER BY genre) AS genre_list
               FROM {MOVIE_GENRES} GROUP BY movie_id) USING (movie_id)
    LEFT JOIN movie_links USING (movie_id)"""

PUBLISH_CURRENT_RATINGS = f"""
    SELECT * FROM {MATRIX} JOIN (
        SELECT user_id, movie_id, count(*) AS n_versions
        FROM (SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 0.5 AND 5) GROUP BY ALL
    ) USING (user_id, movie_id)"""

INDEX_RATING_MATRIX = f"""
    SELECT user_id, movie_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
           dense_rank() OVER (ORDER BY movie_id) - 1 AS movie_index, rating
    FROM {MATRIX}"""

MERGE_RATING_FEED = f"""
    WITH winners AS (
        SELECT e.* FROM {LATEST_EVENTS} e LEFT JOIN {MATRIX} old USING (user_id, movie_id)
        WHERE (old.rated_at > e.rated_at) IS NOT TRUE)
    SELECT user_id, movie_id, rating, rated_at, event_id FROM winners WHERE kind = 'rate'
    UNION ALL
    SELECT *, NULL FROM {MATRIX} ANTI JOIN winners USING (user_id, movie_id)"""

REFRESH_USER_SIMILARITY = f"""
    WITH merged AS ({MERGE_RATING_FEED})
    SELECT user_id, other_user_id,
           CASE WHEN old.similarity IS NULL AND new.similarity IS NOT NULL THEN 'inserted'
                WHEN old.similarity IS NOT NULL AND new.similarity IS NULL THEN 'deleted'
                WHEN abs(old.similarity - new.similarity) > 1e-9 THEN 'updated' END AS outcome,
           old.similarity AS old_similarity, new.similarity AS new_similarity
    FROM {all_pairs_sql(MATRIX)} old FULL JOIN {all_pairs_sql("merged")} new USING (user_id, other_user_id)
    WHERE user_id > other_user_id AND outcome IS NOT NULL"""

REFRESH_RECOMMENDATIONS = f"""
    WITH merged AS ({MERGE_RATING_FEED}), old AS {top_recommendations_sql(MATRIX)}, new AS {top_recommendations_sql("merged")}
    SELECT user_id, movie_id, old.rank AS old_rank, new.rank AS new_rank
    FROM old FULL JOIN new USING (user_id, movie_id)
    WHERE old_rank IS DISTINCT FROM new_rank"""

PUBLISH_RATING_HISTORY = """
    WITH changes AS (
        SELECT * FROM (
            SELECT user_id, movie_id, IF(kind = 'rate', rating, NULL) AS rating, rated_at, event_id
            FROM rating_feed f
            WHERE kind = 'retract' OR (kind = 'rate' AND f.rating BETWEEN 0.5 AND 5)
            UNION ALL
            SELECT *, NULL FROM ratings WHERE rating BETWEEN 0.5 AND 5)
        WHERE rated_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, rated_at
                                   ORDER BY event_id DESC NULLS LAST, rating DESC) = 1),
    turns AS (
        SELECT * FROM changes QUALIFY rating IS DISTINCT FROM
            lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY rated_at))
    SELECT user_id, movie_id, count(rating) OVER in_time AS version, rating,
           rated_at AS valid_from, lead(rated_at) OVER in_time AS valid_to
    FROM turns WINDOW in_time AS (PARTITION BY user_id, movie_id ORDER BY rated_at)
    QUALIFY rating IS NOT NULL"""
