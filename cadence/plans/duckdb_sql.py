"""The catalogue queries restated as plain SQL (DuckDB dialect) over the raw tables.

They are written independently of the Spark plans, as straightforward
single-machine SQL with window functions and ``QUALIFY``, and serve as the
expected results in tests: each constant reads the views ``song_analysis``,
``song_metadata`` and ``song_features`` and returns the same columns as the
query of the same name.
"""

from __future__ import annotations

# Blank: NULL, or empty once characters U+0000-U+0020 are stripped from both ends.
_EDGES = r"'^[\x00-\x20]+|[\x00-\x20]+$'"


def _blank(col: str) -> str:
    return f"({col} IS NULL OR regexp_replace({col}, {_EDGES}, '', 'g') = '')"


def _unwrap(col: str) -> str:
    inner = (
        f"CASE WHEN length({col}) >= 3 AND ((starts_with({col}, 'b''') AND ends_with({col}, ''''))"
        f" OR (starts_with({col}, 'b\"') AND ends_with({col}, '\"')))"
        f" THEN substr({col}, 3, length({col}) - 3) ELSE {col} END"
    )
    return f"CASE WHEN {_blank(f'({inner})')} THEN NULL ELSE ({inner}) END"


def _finite(col: str) -> str:
    return f"CASE WHEN isfinite({col}) THEN {col} END AS {col}"




CLEAN_ANALYSIS_CTE = f"""clean_analysis AS (
  SELECT song_id, {_finite('hotness')}, {_finite('danceability')}, {_finite('duration')},
    {_finite('end_of_fade_in')}, {_finite('energy')}, key, {_finite('key_confidence')},
    {_finite('loudness')}, mode, {_finite('mode_confidence')}, {_finite('start_of_fade_out')},
    {_finite('tempo')}, time_signature, {_finite('time_signature_confidence')},
    segments_start, segments_pitches, segments_timbre, segments_loudness_max,
    segments_loudness_max_time, segments_loudness_start, analyzed_at, loaded_at
  FROM song_analysis
  WHERE NOT {_blank('song_id')}
)"""

# Rows tied on the timestamps are exact repeats in practice; should they differ, the
# row greatest in its remaining columns is kept: in table order, names first, NULL lowest.
_ANALYSIS_TIES = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in (
        "hotness danceability duration end_of_fade_in energy key key_confidence loudness mode "
        "mode_confidence start_of_fade_out tempo time_signature time_signature_confidence "
        "segments_start segments_pitches segments_timbre segments_loudness_max "
        "segments_loudness_max_time segments_loudness_start"
    ).split()
)
_METADATA_TIES = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in (
        "artist_id artist_name title artist_familiarity artist_hotttnesss artist_latitude "
        "artist_longitude artist_location similar_artists artist_terms"
    ).split()
)

LATEST_ANALYSIS_CTE = f"""{CLEAN_ANALYSIS_CTE},
A AS (
  SELECT * FROM clean_analysis
  QUALIFY row_number() OVER (
    PARTITION BY song_id ORDER BY analyzed_at DESC, loaded_at DESC, {_ANALYSIS_TIES}) = 1
)"""

CLEAN_METADATA_CTE = f"""clean_metadata AS (
  SELECT
    CASE WHEN {_blank('song_id')} THEN NULL ELSE song_id END AS song_id,
    CASE WHEN {_blank('artist_id')} THEN NULL ELSE artist_id END AS artist_id,
    {_unwrap('artist_name')} AS artist_name,
    artist_familiarity, artist_hotttnesss, artist_latitude, artist_longitude,
    CASE WHEN {_blank('artist_location')} THEN NULL ELSE artist_location END AS artist_location,
    {_unwrap('title')} AS title,
    list_filter(string_split(similar_artists, ' '), lambda x: x <> '') AS similar_artists,
    list_filter(string_split(artist_terms, ' '), lambda x: x <> '') AS artist_terms,
    loaded_at
  FROM song_metadata
)"""

LATEST_METADATA_CTE = f"""{CLEAN_METADATA_CTE},
M AS (
  SELECT * FROM clean_metadata WHERE song_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY loaded_at DESC, {_METADATA_TIES}) = 1
)"""

CATALOGUE_CTES = f"""WITH {LATEST_METADATA_CTE},
{LATEST_ANALYSIS_CTE},
MA AS (
  SELECT M.song_id, M.artist_id, M.artist_name, M.title, A.hotness, A.danceability, A.energy,
    A.duration, A.end_of_fade_in, A.start_of_fade_out, A.loudness, A.key, A.mode, A.tempo,
    A.time_signature
  FROM M JOIN A ON M.song_id = A.song_id
)"""

MATCHED_SONGS_SQL = f"""{CATALOGUE_CTES}
SELECT * FROM MA"""

CATALOG_SONGS_SQL = f"""{CATALOGUE_CTES}
SELECT M.song_id, M.artist_id, M.artist_name, M.title, A.hotness, A.danceability, A.energy,
  A.duration, A.end_of_fade_in, A.start_of_fade_out, A.loudness, A.key, A.mode, A.tempo,
  A.time_signature
FROM M LEFT JOIN A ON M.song_id = A.song_id"""

SONGS_WITHOUT_ANALYSIS_SQL = f"""{CATALOGUE_CTES}
SELECT song_id, artist_id, title, loaded_at FROM M
WHERE song_id NOT IN (SELECT song_id FROM A)"""

ANALYSIS_WITHOUT_METADATA_SQL = f"""{CATALOGUE_CTES}
SELECT song_id, analyzed_at, loaded_at FROM A
WHERE song_id NOT IN (SELECT song_id FROM M)"""

SONG_FADES_SQL = f"""WITH {LATEST_ANALYSIS_CTE}
SELECT song_id, end_of_fade_in AS fade_in, duration - start_of_fade_out AS fade_out,
  end_of_fade_in + (duration - start_of_fade_out) AS fade
FROM A"""

_ARTIST_COUNTS = """artist_counts AS (
  SELECT artist_id, min(artist_name) AS artist_name, count(*) AS songs
  FROM M WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL GROUP BY artist_id
)"""

TOP_ARTISTS_BY_SONG_COUNT_SQL = f"""{CATALOGUE_CTES}, {_ARTIST_COUNTS}
SELECT CAST(row_number() OVER (ORDER BY songs DESC, artist_id DESC) - 1 AS INTEGER) AS rank,
  artist_id, artist_name, songs
FROM artist_counts ORDER BY songs DESC, artist_id DESC LIMIT 10"""

TOP_ARTISTS_BY_SONG_COUNT_COLLAPSED_SQL = f"""{CATALOGUE_CTES}, {_ARTIST_COUNTS},
survivors AS (
  SELECT * FROM artist_counts
  QUALIFY row_number() OVER (PARTITION BY songs ORDER BY artist_id DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY songs DESC) - 1 AS INTEGER) AS rank,
  artist_id, artist_name, songs
FROM survivors ORDER BY songs DESC LIMIT 10"""

LOUDEST_ARTISTS_SQL = f"""{CATALOGUE_CTES},
means AS (
  SELECT M.artist_id, min(M.artist_name) AS artist_name, avg(coalesce(A.loudness, 0.0)) AS avg_loudness
  FROM M LEFT JOIN A ON M.song_id = A.song_id
  WHERE M.artist_id IS NOT NULL AND M.artist_name IS NOT NULL
  GROUP BY M.artist_id
)
SELECT CAST(row_number() OVER (ORDER BY avg_loudness DESC, artist_id DESC) - 1 AS INTEGER) AS rank,
  artist_id, artist_name, avg_loudness
FROM means ORDER BY avg_loudness DESC, artist_id DESC LIMIT 10"""

LOUDEST_ARTISTS_SKIP_MISSING_SQL = f"""{CATALOGUE_CTES},
means AS (
  SELECT artist_id, min(artist_name) AS artist_name, avg(loudness) AS avg_loudness
  FROM MA
  WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL AND loudness IS NOT NULL AND loudness <> 0
  GROUP BY artist_id
)
SELECT CAST(row_number() OVER (ORDER BY avg_loudness DESC, artist_id DESC) - 1 AS INTEGER) AS rank,
  artist_id, artist_name, avg_loudness
FROM means ORDER BY avg_loudness DESC, artist_id DESC LIMIT 10"""

TOP_ARTISTS_BY_FADE_SQL = f"""{CATALOGUE_CTES},
fades AS (
  SELECT artist_id, artist_name, end_of_fade_in + (duration - start_of_fade_out) AS fade FROM MA
),
totals AS (
  SELECT artist_id, min(artist_name) AS artist_name, sum(fade) / 60 AS fade_minutes
  FROM fades WHERE fade > 0 AND artist_id IS NOT NULL AND artist_name IS NOT NULL
  GROUP BY artist_id
)
SELECT CAST(row_number() OVER (ORDER BY fade_minutes DESC, artist_id DESC) - 1 AS INTEGER) AS rank,
  artist_id, artist_name, fade_minutes
FROM totals ORDER BY fade_minutes DESC, artist_id DESC LIMIT 10"""

HOTTEST_SONGS_SQL = f"""{CATALOGUE_CTES},
pool AS (SELECT song_id, title, hotness FROM MA
  WHERE title IS NOT NULL AND hotness IS NOT NULL AND hotness <> 0)
SELECT CAST(row_number() OVER (ORDER BY hotness DESC, song_id DESC) - 1 AS INTEGER) AS rank,
  song_id, title, hotness
FROM pool ORDER BY hotness DESC, song_id DESC LIMIT 10"""

_LENGTH_POOL = f"""{CATALOGUE_CTES},
pool AS (SELECT song_id, title, duration FROM MA
  WHERE title IS NOT NULL AND duration IS NOT NULL AND duration <> 0),
size AS (SELECT count(*) AS n,
  CASE WHEN count(*) <= 8 THEN 1 WHEN count(*) <= 14 THEN 3 ELSE 5 END AS k FROM pool)"""

LONGEST_SONGS_SQL = f"""{_LENGTH_POOL},
ranked AS (SELECT song_id, title, duration,
  row_number() OVER (ORDER BY duration DESC, song_id DESC) - 1 AS r FROM pool)
SELECT CAST(r AS INTEGER) AS rank, song_id, title, duration / 60 AS minutes
FROM ranked, size WHERE r < size.k"""

SHORTEST_SONGS_SQL = f"""{_LENGTH_POOL},
ranked AS (SELECT song_id, title, duration,
  row_number() OVER (ORDER BY duration ASC, song_id DESC) - 1 AS r FROM pool)
SELECT CAST(r AS INTEGER) AS rank, song_id, title, duration / 60 AS minutes
FROM ranked, size WHERE r < size.k"""

MEDIAN_LENGTH_SONGS_SQL = f"""{_LENGTH_POOL},
ranked AS (SELECT song_id, title, duration,
  row_number() OVER (ORDER BY duration ASC, song_id DESC) - 1 AS p FROM pool)
SELECT CAST(p AS BIGINT) AS position, song_id, title, duration / 60 AS minutes
FROM ranked, size
WHERE p BETWEEN (size.n - 1) // 2 - size.k // 2 AND (size.n - 1) // 2 + size.k // 2"""

TOP_DANCE_ENERGY_SONGS_SQL = f"""{CATALOGUE_CTES},
pool AS (SELECT song_id, title, danceability + energy AS score FROM MA
  WHERE title IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL
    AND NOT (danceability = 0 AND energy = 0))
SELECT CAST(row_number() OVER (ORDER BY score DESC, song_id DESC) - 1 AS INTEGER) AS rank,
  song_id, title, score
FROM pool ORDER BY score DESC, song_id DESC LIMIT 10"""

TOP_SONGS_PER_ARTIST_SQL = f"""{CATALOGUE_CTES},
ranked AS (
  SELECT artist_id, song_id, title, hotness,
    row_number() OVER (PARTITION BY artist_id ORDER BY hotness DESC, song_id DESC) - 1 AS r
  FROM MA WHERE artist_id IS NOT NULL AND hotness IS NOT NULL AND hotness <> 0
)
SELECT artist_id, CAST(r AS INTEGER) AS rank, song_id, title, hotness FROM ranked WHERE r < 3"""

SONGS_OF_FREQUENT_ARTISTS_SQL = f"""{CATALOGUE_CTES},
counted AS (SELECT song_id, artist_id, count(*) OVER (PARTITION BY artist_id) AS artist_songs
  FROM MA WHERE artist_id IS NOT NULL)
SELECT song_id, artist_id, artist_songs FROM counted WHERE artist_songs > 10"""

ARTIST_MEDIAN_DURATION_SQL = f"""{CATALOGUE_CTES},
ranked AS (
  SELECT artist_id, duration,
    row_number() OVER (PARTITION BY artist_id ORDER BY duration) - 1 AS p,
    count(*) OVER (PARTITION BY artist_id) AS songs
  FROM MA WHERE artist_id IS NOT NULL AND duration IS NOT NULL AND duration <> 0
)
SELECT artist_id, songs, duration AS median_duration FROM ranked WHERE p = (songs - 1) // 2"""

DURATION_HISTOGRAM_SQL = f"""WITH {LATEST_ANALYSIS_CTE}
SELECT CAST(floor(duration / 30) * 30 AS DOUBLE) AS bucket_start, count(*) AS songs
FROM A WHERE duration > 0 GROUP BY 1"""

KEY_MODE_DISTRIBUTION_SQL = f"""WITH {LATEST_ANALYSIS_CTE}
SELECT key, mode, time_signature, count(*) AS songs,
  count(*) / (SELECT count(*) FROM A) AS share
FROM A GROUP BY key, mode, time_signature"""

_HOT = """hot AS (
  SELECT song_id, hotness, duration, end_of_fade_in, loudness,
    duration - start_of_fade_out AS fade_out, tempo, key, mode, time_signature
  FROM A WHERE hotness > {t}
)"""

HOT_SONGS_SQL = f"""WITH {LATEST_ANALYSIS_CTE}, {_HOT.format(t=0.95)}
SELECT * FROM hot"""

_MEANS = """SELECT count(*) AS cohort,
  avg(CASE WHEN duration <> 0 THEN duration END) AS duration,
  avg(CASE WHEN end_of_fade_in <> 0 THEN end_of_fade_in END) AS fade_in,
  avg(CASE WHEN loudness <> 0 THEN loudness END) AS loudness,
  avg(CASE WHEN fade_out <> 0 THEN fade_out END) AS fade_out,
  avg(CASE WHEN tempo <> 0 THEN tempo END) AS tempo
FROM hot"""

HOT_SONG_MEANS_SQL = f"""WITH {LATEST_ANALYSIS_CTE}, {_HOT.format(t=0.95)}
{_MEANS}"""


def _mode(col: str) -> str:
    return (
        f"(SELECT {col} FROM hot WHERE {col} IS NOT NULL GROUP BY {col} "
        f"ORDER BY count(*) DESC, {col} ASC LIMIT 1)"
    )


HOT_SONG_MODES_SQL = f"""WITH {LATEST_ANALYSIS_CTE}, {_HOT.format(t=0.95)}
SELECT {_mode('key')} AS key, {_mode('mode')} AS mode, {_mode('time_signature')} AS time_signature"""

_HOT_TERMS = """terms AS (
  SELECT term, count(*) AS occurrences
  FROM (SELECT unnest(M.artist_terms) AS term FROM M WHERE M.song_id IN (SELECT song_id FROM hot))
  GROUP BY term
),
top_terms AS (
  SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, term DESC) - 1 AS INTEGER) AS rank,
    term, occurrences
  FROM terms ORDER BY occurrences DESC, term DESC LIMIT 10
)"""

HOT_SONG_TERMS_SQL = f"""{CATALOGUE_CTES}, {_HOT.format(t=0.95)}, {_HOT_TERMS}
SELECT * FROM top_terms"""

HIT_SONG_PROFILE_SQL = f"""{CATALOGUE_CTES}, {_HOT.format(t=0.95)}, {_HOT_TERMS},
means AS ({_MEANS})
SELECT means.*, {_mode('key')} AS key, {_mode('mode')} AS mode,
  {_mode('time_signature')} AS time_signature,
  coalesce((SELECT list(term ORDER BY rank) FROM top_terms), []::VARCHAR[]) AS top_terms
FROM means"""

TERM_FREQUENCIES_SQL = f"""WITH {LATEST_METADATA_CTE},
tokens AS (SELECT song_id, unnest(artist_terms) AS term FROM M)
SELECT term, count(DISTINCT song_id) AS songs, count(*) AS occurrences FROM tokens GROUP BY term"""

TERM_MEAN_HOTNESS_SQL = f"""{CATALOGUE_CTES},
songs AS (SELECT M.song_id, M.artist_terms, A.hotness FROM M JOIN A ON M.song_id = A.song_id
  WHERE A.hotness IS NOT NULL AND A.hotness <> 0),
tokens AS (SELECT DISTINCT song_id, unnest(artist_terms) AS term, hotness FROM songs)
SELECT term, count(*) AS songs, avg(hotness) AS mean_hotness FROM tokens GROUP BY term"""

_IN_DEGREE = """used AS (
  SELECT * FROM M WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL AND len(similar_artists) > 0
),
contributions AS (
  SELECT unnest(similar_artists) AS artist_id, NULL::VARCHAR AS artist_name, 1 AS w FROM used
  UNION ALL
  SELECT artist_id, artist_name, 0 AS w FROM used
),
in_degree AS (
  SELECT artist_id, min(artist_name) AS artist_name, CAST(sum(w) AS BIGINT) AS mentions
  FROM contributions GROUP BY artist_id
)"""

ARTIST_IN_DEGREE_SQL = f"""WITH {LATEST_METADATA_CTE}, {_IN_DEGREE}
SELECT * FROM in_degree"""

GENERIC_AND_UNIQUE_ARTISTS_SQL = f"""WITH {LATEST_METADATA_CTE}, {_IN_DEGREE},
named AS (SELECT * FROM in_degree WHERE artist_name IS NOT NULL)
SELECT * FROM (SELECT 'generic' AS kind, artist_id, artist_name, mentions FROM named
  ORDER BY mentions DESC, artist_id DESC LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'unique' AS kind, artist_id, artist_name, mentions FROM named
  ORDER BY mentions ASC, artist_id DESC LIMIT 1)"""

_EDGES_CTE = """edges AS (
  SELECT artist_id, similar_id, count(*) AS weight
  FROM (SELECT artist_id, unnest(similar_artists) AS similar_id FROM M
        WHERE artist_id IS NOT NULL AND len(similar_artists) > 0)
  GROUP BY artist_id, similar_id
)"""

SIMILAR_ARTIST_EDGES_SQL = f"""WITH {LATEST_METADATA_CTE}, {_EDGES_CTE}
SELECT * FROM edges"""

MUTUAL_SIMILAR_ARTISTS_SQL = f"""WITH {LATEST_METADATA_CTE}, {_EDGES_CTE}
SELECT e.artist_id AS artist_a, e.similar_id AS artist_b
FROM edges e JOIN edges r ON e.artist_id = r.similar_id AND e.similar_id = r.artist_id
WHERE e.artist_id < e.similar_id"""

MENTIONED_ONLY_ARTISTS_SQL = f"""WITH {LATEST_METADATA_CTE},
named AS (SELECT artist_id AS mentioner, unnest(similar_artists) AS artist_id FROM M
  WHERE artist_id IS NOT NULL)
SELECT artist_id, count(*) AS mentions, count(DISTINCT mentioner) AS mentioning_artists
FROM named
WHERE artist_id NOT IN (SELECT artist_id FROM M WHERE artist_id IS NOT NULL)
GROUP BY artist_id"""

ARTIST_TWO_HOP_REACH_SQL = f"""WITH {LATEST_METADATA_CTE}, {_EDGES_CTE},
pairs AS (SELECT DISTINCT artist_id AS src, similar_id AS dst FROM edges),
reach AS (
  SELECT src, dst FROM pairs WHERE src <> dst
  UNION
  SELECT p.src, q.dst FROM pairs p JOIN pairs q ON p.dst = q.src WHERE p.src <> q.dst
)
SELECT s.src AS artist_id,
  (SELECT count(*) FROM pairs p WHERE p.src = s.src AND p.dst <> s.src) AS one_hop,
  (SELECT count(*) FROM reach r WHERE r.src = s.src) AS two_hop
FROM (SELECT DISTINCT src FROM pairs) s"""

ARTIST_PROFILE_SQL = f"""WITH {LATEST_METADATA_CTE}, {LATEST_ANALYSIS_CTE}, {_IN_DEGREE},
songs AS (
  SELECT M.artist_id, M.artist_name, A.song_id AS analysed_id, A.loudness, A.tempo, A.duration,
    A.end_of_fade_in + (A.duration - A.start_of_fade_out) AS fade
  FROM M LEFT JOIN A ON M.song_id = A.song_id WHERE M.artist_id IS NOT NULL
)
SELECT s.artist_id, min(s.artist_name) AS artist_name, count(*) AS songs,
  count(analysed_id) AS analysed, avg(loudness) AS avg_loudness,
  avg(CASE WHEN tempo <> 0 THEN tempo END) AS avg_tempo,
  avg(CASE WHEN duration <> 0 THEN duration END) AS avg_duration,
  coalesce(sum(CASE WHEN fade > 0 THEN fade END), 0.0) / 60 AS fade_minutes,
  coalesce(max(d.mentions), 0) AS mentions
FROM songs s LEFT JOIN in_degree d ON s.artist_id = d.artist_id
GROUP BY s.artist_id"""


def _profile_for(t: float) -> str:
    return f"""SELECT {t}::DOUBLE AS threshold, * FROM (
  WITH {LATEST_METADATA_CTE}, {LATEST_ANALYSIS_CTE}, {_HOT.format(t=t)}, {_HOT_TERMS},
  means AS ({_MEANS})
  SELECT means.*, {_mode('key')} AS key, {_mode('mode')} AS mode,
    {_mode('time_signature')} AS time_signature,
    coalesce((SELECT list(term ORDER BY rank) FROM top_terms), []::VARCHAR[]) AS top_terms
  FROM means)"""


HIT_PROFILE_BY_THRESHOLD_SQL = "\nUNION ALL\n".join(
    _profile_for(t) for t in (0.5, 0.6, 0.7, 0.8, 0.9, 0.95)
)


# Ingest ---------------------------------------------------------------------------------------

INGEST_SONG_ANALYSIS_SQL = f"""WITH {CLEAN_ANALYSIS_CTE}
SELECT * FROM clean_analysis"""

INGEST_SONG_METADATA_SQL = f"""WITH {CLEAN_METADATA_CTE}
SELECT * FROM clean_metadata"""

_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _feature_value(col: str) -> str:
    text = f"nullif(regexp_replace({col}, {_EDGES}, '', 'g'), '')"
    value = f"CASE WHEN regexp_matches({text}, {_DECIMAL}) THEN TRY_CAST({text} AS DOUBLE) END"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def _feature_int(col: str) -> str:
    value = _feature_value(col)
    return f"CASE WHEN {value} = floor({value}) THEN TRY_CAST({value} AS INTEGER) END"


CLEAN_FEATURES_CTE = f"""typed_features AS (
  SELECT nullif(regexp_replace(song_id, {_EDGES}, '', 'g'), '') AS song_id,
    {_feature_value('duration')} AS duration,
    {_feature_value('end_of_fade_in')} AS end_of_fade_in,
    {_feature_int('key')} AS key,
    {_feature_value('loudness')} AS loudness,
    {_feature_int('mode')} AS mode,
    {_feature_value('tempo')} AS tempo,
    {_feature_int('time_signature')} AS time_signature,
    {_feature_value('start_of_fade_out')} AS start_of_fade_out
  FROM song_features
),
clean_features AS (
  SELECT DISTINCT * FROM typed_features
  WHERE song_id IS NOT NULL AND duration IS NOT NULL AND end_of_fade_in IS NOT NULL
    AND key IS NOT NULL AND loudness IS NOT NULL AND mode IS NOT NULL AND tempo IS NOT NULL
    AND time_signature IS NOT NULL AND start_of_fade_out IS NOT NULL
)"""

INGEST_SONG_FEATURES_SQL = f"""WITH {CLEAN_FEATURES_CTE}
SELECT * FROM clean_features"""

UPSERT_SONG_ANALYSIS_SQL = f"""WITH {LATEST_ANALYSIS_CTE}
SELECT * FROM A"""

UPSERT_SONG_METADATA_SQL = f"""WITH {LATEST_METADATA_CTE}
SELECT * FROM M"""


# Training data --------------------------------------------------------------------------------

_TRAINING = f"""WITH {LATEST_METADATA_CTE}, {CLEAN_FEATURES_CTE},
joined AS (
  SELECT f.*, M.artist_id FROM clean_features f JOIN M ON f.song_id = M.song_id
  WHERE M.artist_id IS NOT NULL AND M.artist_name IS NOT NULL
),
labels AS (
  SELECT artist_id, count(*) AS songs,
    CAST(row_number() OVER (ORDER BY count(*) DESC, artist_id ASC) - 1 AS DOUBLE) AS label
  FROM joined GROUP BY artist_id HAVING count(*) > 10
),
training AS (
  SELECT j.song_id, j.artist_id, l.label,
    [j.duration, j.end_of_fade_in, CAST(j.key AS DOUBLE), j.loudness, CAST(j.mode AS DOUBLE),
     j.tempo, CAST(j.time_signature AS DOUBLE), j.start_of_fade_out] AS features
  FROM joined j JOIN labels l ON j.artist_id = l.artist_id
)"""

TRAINING_SET_SQL = f"""{_TRAINING}
SELECT * FROM training"""

INDEX_ARTISTS_SQL = f"""{_TRAINING}
SELECT artist_id, songs, label FROM labels"""

CLASS_COUNT_SQL = f"""{_TRAINING}
SELECT count(DISTINCT label) AS classes FROM training"""


# Quality and load monitoring ----------------------------------------------------------------

_NUMERIC = [
    "hotness", "danceability", "duration", "end_of_fade_in", "energy", "key", "key_confidence",
    "loudness", "mode", "mode_confidence", "start_of_fade_out", "tempo", "time_signature",
    "time_signature_confidence",
]


def _numeric_profile(col: str) -> str:
    v = f"CAST({col} AS DOUBLE)"
    return f"""SELECT '{col}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {col} IS NULL) AS nulls,
  count(*) FILTER (WHERE isnan({v})) AS nans,
  count(*) FILTER (WHERE isinf({v})) AS infinities,
  count(*) FILTER (WHERE {v} = 0) AS zeros,
  count(*) FILTER (WHERE isfinite({v}) AND {v} < 0) AS negatives,
  min({v}) FILTER (WHERE isfinite({v})) AS min_value,
  max({v}) FILTER (WHERE isfinite({v})) AS max_value
FROM song_analysis"""


ANALYSIS_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_numeric_profile(c) for c in _NUMERIC)

_TEXT = ["song_id", "artist_id", "artist_name", "artist_location", "title", "similar_artists", "artist_terms"]


def _text_profile(col: str) -> str:
    wrapped = (
        f"length({col}) >= 3 AND ((starts_with({col}, 'b''') AND ends_with({col}, ''''))"
        f" OR (starts_with({col}, 'b\"') AND ends_with({col}, '\"')))"
    )
    return f"""SELECT '{col}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {col} IS NULL) AS nulls,
  count(*) FILTER (WHERE {col} IS NOT NULL AND {_blank(col)}) AS blanks,
  count(*) FILTER (WHERE {wrapped}) AS wrapped,
  CAST(coalesce(max(length({col})), 0) AS INTEGER) AS max_chars
FROM song_metadata"""


METADATA_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_text_profile(c) for c in _TEXT)


def _duplicates(table: str) -> str:
    return f"""SELECT '{table}' AS source, song_id, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} t2 WHERE t2.song_id = t.song_id)) AS versions,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM {table} t WHERE NOT {_blank('song_id')}
GROUP BY song_id HAVING count(*) > 1"""


DUPLICATE_SONG_RECORDS_SQL = f"""{_duplicates('song_analysis')}
UNION ALL
{_duplicates('song_metadata')}"""

LATE_ANALYSIS_ROWS_SQL = """SELECT song_id, analyzed_at, loaded_at,
  (epoch_us(loaded_at) - epoch_us(analyzed_at)) / 3600000000.0 AS lag_hours
FROM song_analysis WHERE loaded_at > analyzed_at + INTERVAL 24 HOURS"""

DAILY_LOAD_COUNTS_SQL = """SELECT 'song_analysis' AS source, CAST(loaded_at AS DATE) AS load_date, count(*) AS rows,
  count(*) FILTER (WHERE loaded_at > analyzed_at + INTERVAL 24 HOURS) AS late_rows
FROM song_analysis GROUP BY 2
UNION ALL
SELECT 'song_metadata', CAST(loaded_at AS DATE), count(*), NULL FROM song_metadata GROUP BY 2"""

ARTIST_NAME_VARIANTS_SQL = f"""WITH {CLEAN_METADATA_CTE}
SELECT artist_id, list_sort(list(DISTINCT artist_name)) AS names, count(*) AS rows
FROM clean_metadata WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
GROUP BY artist_id HAVING count(DISTINCT artist_name) >= 2"""


# Segment counts -------------------------------------------------------------------------------

_LISTS = ["segments_start", "segments_pitches", "segments_timbre", "segments_loudness_max",
          "segments_loudness_max_time", "segments_loudness_start"]


def _tokens(col: str) -> str:
    return f"list_filter(string_split({col}, ' '), lambda x: x <> '')"


def _usable(col: str) -> str:
    bad = (
        f"len(list_filter({_tokens(col)}, lambda x: NOT (regexp_matches(x, {_DECIMAL})"
        " AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false))))"
    )
    return f"({col} IS NOT NULL AND {bad} = 0)"


def _length(col: str) -> str:
    n = f"len({_tokens(col)})"
    return f"({n} // 12)" if col in ("segments_pitches", "segments_timbre") else n


_SEGMENT_CHECK = f"""checked AS (
  SELECT song_id,
    {' OR '.join(f'{c} IS NULL' for c in _LISTS)} AS missing,
    NOT ({' AND '.join(_usable(c) for c in _LISTS)}) AS bad,
    len({_tokens('segments_start')}) AS n,
    {' AND '.join(f"{_length(c)} = len({_tokens('segments_start')})" for c in _LISTS)} AS same
  FROM A
),
valid AS (SELECT song_id, n FROM checked WHERE NOT missing AND NOT bad AND same AND n > 0)"""

MEAN_SEGMENT_COUNT_SQL = f"""WITH {LATEST_ANALYSIS_CTE}, {_SEGMENT_CHECK}
SELECT count(*) AS songs, CAST(coalesce(sum(n), 0) AS BIGINT) AS segments,
  CAST(CASE WHEN count(*) > 0 THEN sum(n) // count(*) END AS INTEGER) AS length
FROM valid"""

SEGMENT_COUNT_DISTRIBUTION_SQL = f"""WITH {LATEST_ANALYSIS_CTE}, {_SEGMENT_CHECK}
SELECT CAST(n AS INTEGER) AS n, count(*) AS songs FROM valid GROUP BY n"""

INVALID_SEGMENT_SONGS_SQL = f"""WITH {LATEST_ANALYSIS_CTE}, {_SEGMENT_CHECK}
SELECT song_id,
  CASE WHEN missing THEN 'missing' WHEN bad THEN 'bad_number' WHEN n = 0 THEN 'empty'
       ELSE 'length_mismatch' END AS reason
FROM checked WHERE song_id NOT IN (SELECT song_id FROM valid)"""


# Streaming results once the whole table has been consumed -------------------------------------

STREAM_INGEST_SONG_ANALYSIS_SQL = UPSERT_SONG_ANALYSIS_SQL

STREAM_INGEST_SONG_METADATA_SQL = UPSERT_SONG_METADATA_SQL

STREAMING_ARTIST_SONG_COUNTS_SQL = f"""WITH {LATEST_METADATA_CTE}, {_ARTIST_COUNTS}
SELECT artist_id, artist_name, songs FROM artist_counts"""

STREAMING_ARTIST_IN_DEGREE_SQL = ARTIST_IN_DEGREE_SQL

STREAMING_HOT_SONG_ALERTS_SQL = f"""SELECT song_id, hotness, analyzed_at, loaded_at FROM song_analysis
WHERE NOT {_blank('song_id')} AND isfinite(hotness) AND hotness > 0.95
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY loaded_at, analyzed_at, hotness) = 1"""

STREAMING_HOURLY_ANALYSIS_COUNTS_SQL = f"""WITH r AS (
  SELECT song_id, analyzed_at, loaded_at FROM song_analysis WHERE NOT {_blank('song_id')}
),
per_load AS (SELECT loaded_at, max(analyzed_at) AS top FROM r GROUP BY loaded_at),
marks AS (
  SELECT loaded_at,
    max(top) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM per_load
),
kept AS (
  SELECT r.* FROM r JOIN marks USING (loaded_at)
  WHERE marks.before IS NULL OR NOT (r.analyzed_at < marks.before - INTERVAL 2 HOURS)
)
SELECT date_trunc('hour', analyzed_at) AS window_start, count(*) AS rows, count(DISTINCT song_id) AS songs
FROM kept GROUP BY 1"""


# The whole answer table -----------------------------------------------------------------------


def _answer(task: str, sql: str, rank: str, item: str, name: str | None, value: str) -> str:
    name_sql = name if name else "NULL"
    return (
        f"SELECT '{task}' AS task, CAST({rank} AS BIGINT) AS rank, CAST({item} AS VARCHAR) AS item_id, "
        f"CAST({name_sql} AS VARCHAR) AS item_name, CAST({value} AS DOUBLE) AS value FROM ({sql})"
    )


_PROFILE_ITEMS = ["duration", "fade_in", "loudness", "fade_out", "tempo", "key", "mode", "time_signature"]

CATALOG_ANSWERS_SQL = "\nUNION ALL\n".join(
    [
        _answer("songs_per_artist", TOP_ARTISTS_BY_SONG_COUNT_SQL, "rank", "artist_id", "artist_name", "songs"),
        _answer("loudness", LOUDEST_ARTISTS_SQL, "rank", "artist_id", "artist_name", "avg_loudness"),
        _answer("hotness", HOTTEST_SONGS_SQL, "rank", "song_id", "title", "hotness"),
        _answer("fade", TOP_ARTISTS_BY_FADE_SQL, "rank", "artist_id", "artist_name", "fade_minutes"),
        _answer("longest", LONGEST_SONGS_SQL, "rank", "song_id", "title", "minutes"),
        _answer("shortest", SHORTEST_SONGS_SQL, "rank", "song_id", "title", "minutes"),
        _answer("median", MEDIAN_LENGTH_SONGS_SQL, "position", "song_id", "title", "minutes"),
        _answer("dance_energy", TOP_DANCE_ENERGY_SONGS_SQL, "rank", "song_id", "title", "score"),
        _answer(
            "generic_unique",
            GENERIC_AND_UNIQUE_ARTISTS_SQL,
            "CASE WHEN kind = 'generic' THEN 0 ELSE 1 END",
            "artist_id",
            "artist_name",
            "mentions",
        ),
        _answer("hit_terms", HOT_SONG_TERMS_SQL, "rank", "term", None, "occurrences"),
    ]
    + [
        _answer("hit_profile", HIT_SONG_PROFILE_SQL, str(i), f"'{item}'", None, item)
        for i, item in enumerate(_PROFILE_ITEMS)
    ]
)

STREAMING_CATALOG_ANSWERS_SQL = CATALOG_ANSWERS_SQL


# The average song -------------------------------------------------------------------------------


def _values(col: str) -> str:
    return f"list_transform({_tokens(col)}, lambda x: CAST(x AS DOUBLE))"


_VALID_SEGMENTS = f"""parsed AS (
  SELECT checked.song_id, checked.n,
    {_values('segments_start')} AS st, {_values('segments_loudness_max')} AS lm,
    {_values('segments_loudness_max_time')} AS lmt, {_values('segments_loudness_start')} AS ls,
    {_values('segments_pitches')} AS pf, {_values('segments_timbre')} AS tf
  FROM checked JOIN A ON checked.song_id = A.song_id
  WHERE NOT missing AND NOT bad AND same AND checked.n > 0
),
target AS (SELECT CAST(sum(n) // count(*) AS BIGINT) AS l FROM parsed)"""

_CHANNEL_VALUES = ", ".join(
    ["st[j + 1] AS start", "lm[j + 1] AS loudness_max", "lmt[j + 1] AS loudness_max_time", "ls[j + 1] AS loudness_start"]
    + [f"pf[12 * j + {c + 1}] AS pitch_{c}" for c in range(12)]
    + [f"tf[12 * j + {c + 1}] AS timbre_{c}" for c in range(12)]
)
_CHANNEL_NAMES = (
    ["start", "loudness_max", "loudness_max_time", "loudness_start"]
    + [f"pitch_{c}" for c in range(12)]
    + [f"timbre_{c}" for c in range(12)]
)


def _average(memberships: str) -> str:
    means = ", ".join(f"avg({c}) AS {c}" for c in _CHANNEL_NAMES)
    return f"""WITH {LATEST_ANALYSIS_CTE}, {_SEGMENT_CHECK}, {_VALID_SEGMENTS},
members AS ({memberships}),
pooled AS (SELECT slot, count(*) AS segments, {means} FROM members GROUP BY slot),
slots AS (SELECT CAST(unnest(range((SELECT l FROM target))) AS INTEGER) AS slot)
SELECT slots.slot, coalesce(pooled.segments, 0) AS segments, {", ".join(f"pooled.{c}" for c in _CHANNEL_NAMES)}
FROM slots LEFT JOIN pooled ON slots.slot = pooled.slot"""


AVERAGE_SONG_SQL = _average(
    f"""SELECT CAST(j * (SELECT l FROM target) // n AS INTEGER) AS slot, {_CHANNEL_VALUES}
    FROM (SELECT *, unnest(range(n)) AS j FROM parsed)"""
)

AVERAGE_SONG_OVERLAP_SQL = _average(
    f"""SELECT slot, {_CHANNEL_VALUES}
    FROM (
      SELECT *, unnest(range(b, least(b + c, n))) AS j FROM (
        SELECT *, slot * n // l AS b,
          n // l + CASE WHEN (slot * (n % l)) % l < n % l THEN 1 ELSE 0 END AS c
        FROM (SELECT parsed.*, target.l, CAST(unnest(range(target.l)) AS INTEGER) AS slot
              FROM parsed, target)
      )
    )"""
)

SONG_SEGMENT_SUMMARY_SQL = f"""WITH {LATEST_ANALYSIS_CTE}, {_SEGMENT_CHECK}, {_VALID_SEGMENTS}
SELECT song_id, CAST(n AS INTEGER) AS n, list_sum(lm) / n AS mean_loudness_max,
  list_transform(range(12), lambda c: list_sum(list_filter(pf, lambda v, i: (i - 1) % 12 = c AND i <= 12 * n)) / n) AS mean_pitches,
  list_transform(range(12), lambda c: list_sum(list_filter(tf, lambda v, i: (i - 1) % 12 = c AND i <= 12 * n)) / n) AS mean_timbre,
  st[n] AS last_start
FROM parsed"""


def _matrix(col: str) -> str:
    flat = _values(col)
    return (
        f"list_transform(range(len({_tokens(col)}) // 12), "
        f"lambda r: ({flat})[12 * r + 1 : 12 * r + 12])"
    )


PARSE_SEGMENTS_SQL = f"""WITH {LATEST_ANALYSIS_CTE}
SELECT song_id,
  coalesce({' AND '.join(_usable(c) for c in _LISTS)}
    AND {' AND '.join(f"{_length(c)} = len({_tokens('segments_start')})" for c in _LISTS)}
    AND len({_tokens('segments_start')}) > 0, false) AS valid,
  CAST(CASE WHEN {_usable('segments_start')} THEN len({_tokens('segments_start')}) END AS INTEGER) AS n,
  CASE WHEN {_usable('segments_start')} THEN {_values('segments_start')} END AS segments_start,
  CASE WHEN {_usable('segments_pitches')} THEN {_matrix('segments_pitches')} END AS segments_pitches,
  CASE WHEN {_usable('segments_timbre')} THEN {_matrix('segments_timbre')} END AS segments_timbre,
  CASE WHEN {_usable('segments_loudness_max')} THEN {_values('segments_loudness_max')} END AS segments_loudness_max,
  CASE WHEN {_usable('segments_loudness_max_time')} THEN {_values('segments_loudness_max_time')} END
    AS segments_loudness_max_time,
  CASE WHEN {_usable('segments_loudness_start')} THEN {_values('segments_loudness_start')} END
    AS segments_loudness_start
FROM A"""

RESAMPLE_SEGMENTS_SQL = f"""WITH {LATEST_ANALYSIS_CTE}, {_SEGMENT_CHECK}, {_VALID_SEGMENTS},
members AS (
  SELECT song_id, CAST(j * (SELECT l FROM target) // n AS INTEGER) AS slot, {_CHANNEL_VALUES}
  FROM (SELECT *, unnest(range(n)) AS j FROM parsed)
)
SELECT song_id, slot, CAST(count(*) AS INTEGER) AS weight,
  [{", ".join(f"sum({c})" for c in _CHANNEL_NAMES)}] AS sums
FROM members GROUP BY song_id, slot"""

BUILD_SONG_CATALOG_SQL = f"""WITH {LATEST_METADATA_CTE}, {LATEST_ANALYSIS_CTE}, {_SEGMENT_CHECK}
SELECT coalesce(M.song_id, A.song_id) AS song_id, M.song_id IS NOT NULL AS has_metadata,
  A.song_id IS NOT NULL AS has_analysis, M.artist_id, M.artist_name, M.title, M.artist_terms,
  A.duration, A.loudness, A.hotness, A.tempo,
  A.end_of_fade_in + (A.duration - A.start_of_fade_out) AS fade,
  CASE WHEN A.song_id IS NOT NULL THEN
    coalesce(NOT checked.missing AND NOT checked.bad AND checked.same AND checked.n > 0, false) END
    AS segments_valid
FROM M FULL OUTER JOIN A ON M.song_id = A.song_id
LEFT JOIN checked ON checked.song_id = A.song_id"""


# Added catalogue views ------------------------------------------------------------------------

ARTIST_HIT_SHARE_SQL = f"""{CATALOGUE_CTES}
SELECT M.artist_id, min(M.artist_name) AS artist_name, count(*) AS analysed,
  count(*) FILTER (WHERE A.hotness > 0.95) AS hits,
  count(*) FILTER (WHERE A.hotness > 0.95) / count(*) AS hit_share
FROM M JOIN A ON M.song_id = A.song_id
WHERE M.artist_id IS NOT NULL AND A.hotness <> 0
GROUP BY M.artist_id"""

TERM_DURATION_PROFILE_SQL = f"""{CATALOGUE_CTES},
rows AS (
  SELECT DISTINCT M.song_id, unnest(M.artist_terms) AS term, A.duration
  FROM M JOIN A ON M.song_id = A.song_id WHERE A.duration > 0
),
ranked AS (
  SELECT term, duration, row_number() OVER (PARTITION BY term ORDER BY duration) - 1 AS p,
    count(*) OVER (PARTITION BY term) AS songs
  FROM rows
)
SELECT term, max(songs) AS songs,
  (SELECT avg(duration) FROM rows r WHERE r.term = ranked.term) AS mean_duration,
  max(CASE WHEN p = (songs - 1) // 2 THEN duration END) AS median_duration,
  max(duration) AS max_duration
FROM ranked GROUP BY term"""

SEGMENT_CHANNEL_RANGES_SQL = f"""WITH {LATEST_ANALYSIS_CTE}, {_SEGMENT_CHECK}, {_VALID_SEGMENTS},
members AS (SELECT {_CHANNEL_VALUES} FROM (SELECT *, unnest(range(n)) AS j FROM parsed))
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS channel, count(*) AS segments, min({c}) AS min_value, max({c}) AS max_value, "
    f"avg({c}) AS mean_value FROM members"
    for c in _CHANNEL_NAMES
)


SIMILAR_ARTIST_COMPONENTS_SQL = f"""WITH RECURSIVE {LATEST_METADATA_CTE}, {_EDGES_CTE},
links AS (
  SELECT artist_id AS src, similar_id AS dst FROM edges WHERE artist_id <> similar_id
  UNION
  SELECT similar_id, artist_id FROM edges WHERE artist_id <> similar_id
),
nodes AS (SELECT artist_id AS id FROM edges UNION SELECT similar_id FROM edges),
reach(id, other) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT reach.id, links.dst FROM reach JOIN links ON reach.other = links.src
),
labels AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)
SELECT id AS artist_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM labels"""
