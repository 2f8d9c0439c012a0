"""Reference SQL for the named queries with their default parameters.

Each constant states, in plain SQL over the input tables registered as views
under their own names, what one query returns. The test suite runs them on
DuckDB and compares the rows with the Spark result; they are written for
clarity, not speed, and share the rules below as common table expressions:

* clean rows: exact repeats once, per record only the latest edit;
* window rows: clean rows dated inside the event's schedule rows;
* group accounts dropped, except the spared school and foundation accounts
  (birder tables drop them all);
* group_id: the outing id, else the checklist id.
"""

from __future__ import annotations

from . import params

NATIONAL = params.NATIONAL_EVENT
MULTI = params.MULTIREGIONAL_EVENT
SIMPLE = params.SIMPLE_EVENT

CLEAN = """clean AS (
  SELECT DISTINCT o.* FROM observations o
  JOIN (SELECT global_unique_identifier AS g, max(last_edited_date) AS m FROM observations GROUP BY 1) x
    ON o.global_unique_identifier = x.g AND o.last_edited_date = x.m)"""

SPARED = ("((full_name LIKE '%Salem%' AND full_name LIKE '%School Students%') "
          "OR full_name LIKE '%Salem Ornithological Foundation%')")

EXCLUDED = f"""excluded AS (
  SELECT observer_id FROM group_accounts WHERE (ga_1 = 1 OR ga_2 = 1) AND NOT {SPARED})"""

EXCLUDED_ALL = """excluded AS (SELECT observer_id FROM group_accounts WHERE ga_1 = 1 OR ga_2 = 1)"""


def _window(short_code: str, edition: int) -> str:
    return f"""win AS (
  SELECT c.*, coalesce(c.group_identifier, c.sampling_event_identifier) AS group_id FROM clean c
  WHERE EXISTS (SELECT 1 FROM event_schedule s WHERE s.short_code = '{short_code}' AND s.edition = {edition}
                AND c.observation_date BETWEEN s.start_date AND s.end_date)
    AND c.observer_id NOT IN (SELECT observer_id FROM excluded))"""


def _editions(short_code: str, min_edition: int | None = None) -> str:
    floor = f" AND s.edition >= {min_edition}" if min_edition is not None else ""
    return f"""ed AS (
  SELECT DISTINCT s.edition, c.global_unique_identifier
  FROM clean c JOIN event_schedule s ON s.short_code = '{short_code}'
   AND c.observation_date BETWEEN s.start_date AND s.end_date AND year(c.observation_date) = s.edition{floor}),
win AS (
  SELECT c.*, ed.edition, coalesce(c.group_identifier, c.sampling_event_identifier) AS group_id
  FROM clean c JOIN ed USING (global_unique_identifier)
  WHERE c.observer_id NOT IN (SELECT observer_id FROM excluded))"""


def _prefix(short_code: str, edition: int, birders_only: bool = False) -> str:
    return f"WITH {CLEAN},\n{EXCLUDED_ALL if birders_only else EXCLUDED},\n{_window(short_code, edition)}"


def _edition_prefix(short_code: str, min_edition: int | None = None) -> str:
    return f"WITH {CLEAN},\n{EXCLUDED},\n{_editions(short_code, min_edition)}"


def _measures(source: str, keys: list[str]) -> str:
    """The seven headline measures of ``source`` per ``keys`` (one row overall when empty)."""
    k = ", ".join(keys)
    ksel = f"{k}, " if keys else ""
    group = f" GROUP BY {k}" if keys else ""
    on = " AND ".join(f"m.{c} IS NOT DISTINCT FROM p.{c}" for c in keys) or "TRUE"
    return f"""m AS (
  SELECT {ksel}
    count(DISTINCT CASE WHEN category IN ('species', 'issf') THEN common_name END)::BIGINT AS species,
    count(DISTINCT sampling_event_identifier)::BIGINT AS lists_all,
    count(DISTINCT group_id)::BIGINT AS lists_unique,
    count(DISTINCT CASE WHEN all_species_reported = 1 THEN group_id END)::BIGINT AS lists_complete,
    count(DISTINCT observer_id)::BIGINT AS participants,
    count(DISTINCT locality_id)::BIGINT AS locations
  FROM {source}{group}),
p AS (
  SELECT {ksel} sum(duration_minutes * number_observers / 60.0) AS ph
  FROM (SELECT DISTINCT {ksel} sampling_event_identifier, duration_minutes, number_observers FROM {source})
  {group})
SELECT {', '.join('m.' + c for c in keys) + ', ' if keys else ''}m.species, m.lists_all, m.lists_unique,
       m.lists_complete, m.participants, m.locations, coalesce(p.ph, 0.0)::DOUBLE AS person_hours
FROM m LEFT JOIN p ON {on}"""


OVERALL_STATS_SQL = f"{_prefix(NATIONAL.short_code, NATIONAL.edition)},\n{_measures('win', [])}"
STATS_BY_STATE_SQL = f"{_prefix(NATIONAL.short_code, NATIONAL.edition)},\n{_measures('win', ['state_code'])}"
STATS_BY_DISTRICT_SQL = f"{_prefix(NATIONAL.short_code, NATIONAL.edition)},\n{_measures('win', ['county_code'])}"
STATS_BY_COUNTRY_SQL = f"{_prefix(MULTI.short_code, MULTI.edition)},\n{_measures('win', ['country'])}"
STATS_BY_YEAR_SQL = f"{_edition_prefix(NATIONAL.short_code)},\n{_measures('win', ['edition'])}"
MULTI_STATS_BY_YEAR_SQL = f"{_edition_prefix(MULTI.short_code)},\n{_measures('win', ['edition'])}"
STATS_BY_COUNTRY_YEAR_SQL = f"{_edition_prefix(MULTI.short_code)},\n{_measures('win', ['country', 'edition'])}"
STATS_BY_STATE_YEAR_SQL = f"{_edition_prefix(NATIONAL.short_code)},\n{_measures('win', ['state_code', 'edition'])}"

ALL_EVENTS_SCORECARD_SQL = f"""WITH {CLEAN},
{EXCLUDED},
sched AS (SELECT DISTINCT short_code, type_code, edition, start_date, end_date FROM event_schedule),
win AS (
  SELECT c.*, s.short_code, s.type_code, s.edition,
         coalesce(c.group_identifier, c.sampling_event_identifier) AS group_id
  FROM clean c JOIN sched s ON c.observation_date BETWEEN s.start_date AND s.end_date
  WHERE c.observer_id NOT IN (SELECT observer_id FROM excluded)),
{_measures('win', ['short_code', 'type_code', 'edition'])}"""

ACTIVE_EVENTS_SQL = f"""SELECT DISTINCT
  short_code || coalesce('_' || type_code, '') || '_' || edition AS full_code, full_name, short_code, type_code,
  edition::INTEGER AS edition, start_date, end_date, end_date <> start_date AS multi_day,
  CASE WHEN short_code = 'GBBC' THEN 'national' WHEN short_code = 'HBC' THEN 'multiregional'
       ELSE 'simple' END AS report_kind
FROM event_schedule WHERE edition = {params.CURRENT_EDITION} AND (month(start_date) IN (2) OR month(end_date) IN (2))"""

OBSERVER_NAMES_SQL = """SELECT observer_id, coalesce(first_name, 'NA') || ' ' || coalesce(last_name, 'NA') AS full_name
FROM observers"""

GROUP_ACCOUNT_EXCLUSIONS_SQL = f"""SELECT observer_id, CASE WHEN ga_1 = 1 THEN 'GA.1' ELSE 'GA.2' END AS category,
  {SPARED} AS spared
FROM group_accounts WHERE ga_1 = 1 OR ga_2 = 1"""

ADMIN_CHILDREN_SQL = f"""SELECT code, name, (length(code) - length(replace(code, '-', '')))::INTEGER AS level
FROM admin_units
WHERE contains(code, '{params.COUNTRY_CODE}') AND code <> '{params.COUNTRY_CODE}'
  AND length(code) - length(replace(code, '-', '')) = 1
  AND EXISTS (SELECT 1 FROM admin_units WHERE code = '{params.COUNTRY_CODE}')"""

REGION_NAMES_SQL = f"""SELECT code, name FROM admin_units WHERE code = '{params.COUNTRY_CODE}'
UNION ALL
SELECT code, name FROM ({ADMIN_CHILDREN_SQL})"""

CAMPUS_SITES = """sites AS (
  SELECT DISTINCT trim(campus) AS campus, edition::INTEGER AS edition, trim(id) AS locality_id
  FROM (SELECT campus, edition, unnest(string_split(locality_ids, ',')) AS id FROM campus_registrations)
  WHERE trim(id) <> '')"""

CAMPUS_EXPAND_SQL = f"WITH {CAMPUS_SITES} SELECT campus, edition, locality_id FROM sites"

_CAMPUS_WIN = f"""{CAMPUS_SITES},
cw AS (
  SELECT DISTINCT s.campus, w.* FROM win w
  JOIN (SELECT DISTINCT campus, locality_id FROM sites WHERE edition = {NATIONAL.edition}) s
    ON w.locality_id = s.locality_id)"""

STATS_BY_CAMPUS_SQL = f"{_prefix(NATIONAL.short_code, NATIONAL.edition)},\n{_CAMPUS_WIN},\n{_measures('cw', ['campus'])}"

STATS_BY_CAMPUS_YEAR_SQL = f"""{_edition_prefix(NATIONAL.short_code)},
{CAMPUS_SITES},
cw AS (SELECT DISTINCT s.campus, w.* FROM win w JOIN sites s ON w.locality_id = s.locality_id
       AND w.edition = s.edition),
{_measures('cw', ['campus', 'edition'])}"""

NAMES = """names AS (
  SELECT observer_id, coalesce(first_name, 'NA') || ' ' || coalesce(last_name, 'NA') AS full_name FROM observers)"""

CAMPUS_PARTICIPANTS_SQL = f"""{_prefix(NATIONAL.short_code, NATIONAL.edition)},
{_CAMPUS_WIN},
{NAMES},
people AS (SELECT DISTINCT cw.campus, n.full_name FROM cw LEFT JOIN names n USING (observer_id))
SELECT campus, CASE WHEN bool_or(full_name IS NULL) THEN NULL
                    ELSE string_agg(full_name, ', ' ORDER BY full_name COLLATE "C") END AS names
FROM people GROUP BY campus"""

CAMPUS_MOST_COMMON_SQL = f"""{_prefix(NATIONAL.short_code, NATIONAL.edition)},
{_CAMPUS_WIN},
per_name AS (SELECT campus, common_name, count(DISTINCT group_id) AS n FROM cw GROUP BY 1, 2),
per_campus AS (SELECT campus, count(DISTINCT group_id) AS d FROM cw GROUP BY 1),
ranked AS (SELECT campus, common_name, n,
                  row_number() OVER (PARTITION BY campus ORDER BY n DESC, common_name COLLATE "C") AS r
           FROM per_name)
SELECT r.campus, r.common_name, 100.0 * r.n / p.d AS rep_freq
FROM ranked r JOIN per_campus p USING (campus) WHERE r.r = 1"""

MIGRATORY_CALENDAR_SQL = f"""WITH {CLEAN}
SELECT DISTINCT global_unique_identifier, year(observation_date)::INTEGER AS year,
  month(observation_date)::INTEGER AS month, day(observation_date)::INTEGER AS day_m,
  (CASE WHEN month(observation_date) > 5 THEN year(observation_date) ELSE year(observation_date) - 1 END)::INTEGER
    AS m_year,
  (CASE WHEN month(observation_date) > 5 THEN month(observation_date) - 5 ELSE month(observation_date) + 7 END)::INTEGER
    AS m_month
FROM clean"""

EDITION_HISTORY_SQL = f"""WITH {CLEAN}
SELECT DISTINCT c.global_unique_identifier, s.edition::INTEGER AS edition, c.observation_date
FROM clean c JOIN event_schedule s ON s.short_code = '{NATIONAL.short_code}'
 AND c.observation_date BETWEEN s.start_date AND s.end_date AND year(c.observation_date) = s.edition"""

EVENT_PREPARE_SQL = f"""{_prefix(NATIONAL.short_code, NATIONAL.edition)},
{NAMES}
SELECT w.global_unique_identifier, w.sampling_event_identifier, w.observer_id, n.full_name, w.group_id,
  w.observation_date, year(w.observation_date)::INTEGER AS year, month(w.observation_date)::INTEGER AS month,
  day(w.observation_date)::INTEGER AS day_m
FROM win w LEFT JOIN names n USING (observer_id)"""


def _lists_birders(key: str, key_list: str) -> str:
    return f"""{_prefix(NATIONAL.short_code, NATIONAL.edition)},
keys AS ({key_list}),
counts AS (SELECT {key}, count(DISTINCT sampling_event_identifier) AS l, count(DISTINCT observer_id) AS p
           FROM win WHERE {key} IS NOT NULL GROUP BY 1)
SELECT coalesce(k.code, c.{key}) AS {key}, coalesce(c.l, 0)::BIGINT AS lists_all,
       coalesce(c.p, 0)::BIGINT AS participants
FROM keys k FULL JOIN counts c ON k.code = c.{key}"""


_STATES = (f"SELECT code FROM admin_units WHERE code LIKE '{params.COUNTRY_CODE}-%' "
           "AND length(code) - length(replace(code, '-', '')) = 1")
_DISTRICTS = (f"SELECT code FROM admin_units WHERE code LIKE '{params.COUNTRY_CODE}%' "
              "AND length(code) - length(replace(code, '-', '')) = 2")

LISTS_BIRDERS_BY_STATE_SQL = _lists_birders("state_code", _STATES)
LISTS_BIRDERS_BY_DISTRICT_SQL = _lists_birders("county_code", _DISTRICTS)

_DAYS = f"""days AS (
  SELECT DISTINCT unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS d
  FROM event_schedule WHERE short_code = '{NATIONAL.short_code}' AND edition = {NATIONAL.edition})"""

LISTS_BIRDERS_BY_DAY_SQL = f"""{_prefix(NATIONAL.short_code, NATIONAL.edition)},
{_DAYS},
counts AS (SELECT observation_date, count(DISTINCT sampling_event_identifier) AS l,
                  count(DISTINCT observer_id) AS p FROM win GROUP BY 1)
SELECT d AS observation_date, coalesce(l, 0)::BIGINT AS lists_all, coalesce(p, 0)::BIGINT AS participants
FROM days LEFT JOIN counts ON days.d = counts.observation_date"""

LISTS_BY_STATE_DAY_SQL = f"""{_prefix(NATIONAL.short_code, NATIONAL.edition)},
{_DAYS},
grid AS (SELECT s.code, days.d FROM ({_STATES}) s, days),
counts AS (SELECT state_code, observation_date, count(DISTINCT sampling_event_identifier) AS l,
                  count(DISTINCT observer_id) AS p FROM win WHERE state_code IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(g.code, c.state_code) AS state_code, coalesce(g.d, c.observation_date) AS observation_date,
       coalesce(c.l, 0)::BIGINT AS lists_all, coalesce(c.p, 0)::BIGINT AS participants
FROM grid g FULL JOIN counts c ON g.code = c.state_code AND g.d = c.observation_date"""

DISTRICTS_PER_YEAR_SQL = f"""{_edition_prefix(NATIONAL.short_code)}
SELECT edition::INTEGER AS edition,
  (count(DISTINCT county_code) + max(CASE WHEN county_code IS NULL THEN 1 ELSE 0 END))::BIGINT AS districts
FROM win GROUP BY edition"""

REPORTING_FREQUENCY_SQL = f"""{_prefix(NATIONAL.short_code, NATIONAL.edition)},
done AS (SELECT * FROM win WHERE all_species_reported = 1 AND state_code IS NOT NULL),
d AS (SELECT state_code, count(DISTINCT group_id) AS d FROM done GROUP BY 1)
SELECT n.state_code AS unit, n.common_name, 100.0 * n.n / d.d AS rep_freq
FROM (SELECT state_code, common_name, count(DISTINCT group_id) AS n FROM done GROUP BY 1, 2) n
JOIN d USING (state_code)"""


def _avg_freq(unit: str, outer: str | None, source: str = "win") -> str:
    """Averaged frequency of every name over qualifying units (more than 10 outings).

    Without ``outer`` all qualifying units form one group.
    """
    o = outer or "'all'"
    return f"""done AS (SELECT *, {o} AS grp FROM {source} WHERE all_species_reported = 1),
qual AS (SELECT {unit}, count(DISTINCT group_id) AS d FROM done GROUP BY {unit} HAVING count(DISTINCT group_id) > 10),
freq AS (SELECT n.{unit}, n.common_name, 100.0 * n.n / q.d AS f
         FROM (SELECT {unit}, common_name, count(DISTINCT group_id) AS n FROM done GROUP BY 1, 2) n
         JOIN qual q ON n.{unit} IS NOT DISTINCT FROM q.{unit}),
members AS (SELECT DISTINCT m.grp, m.{unit} FROM done m JOIN qual q ON m.{unit} IS NOT DISTINCT FROM q.{unit}),
k AS (SELECT grp, count(*) AS k FROM members GROUP BY grp),
s AS (SELECT m.grp, f.common_name, sum(f.f) AS s
      FROM freq f JOIN members m ON f.{unit} IS NOT DISTINCT FROM m.{unit} GROUP BY m.grp, f.common_name),
avg AS (SELECT s.grp, s.common_name, s.s / k.k AS avg_freq FROM s JOIN k ON s.grp IS NOT DISTINCT FROM k.grp)"""


AVG_FREQUENCY_OVERALL_SQL = f"""{_prefix(NATIONAL.short_code, NATIONAL.edition)},
{_avg_freq('state_code', None)}
SELECT common_name, avg_freq FROM avg"""

TOP_SPECIES_BY_COUNTRY_SQL = f"""{_prefix(MULTI.short_code, MULTI.edition)},
{_avg_freq('county_code', 'country')},
ranked AS (SELECT grp AS country, common_name, avg_freq,
  row_number() OVER (PARTITION BY grp ORDER BY round(avg_freq, 9) DESC, common_name COLLATE "C") AS rank FROM avg)
SELECT country, rank::INTEGER AS rank, common_name, avg_freq FROM ranked WHERE rank <= 5"""

SPECIES_FREQUENCY_SERIES_SQL = f"""{_edition_prefix(NATIONAL.short_code, params.SERIES_FIRST_EDITION)},
done AS (SELECT * FROM win WHERE all_species_reported = 1),
qual AS (SELECT county_code, count(DISTINCT group_id) AS d FROM done GROUP BY 1 HAVING count(DISTINCT group_id) > 10),
freq AS (SELECT n.edition, n.county_code, n.common_name, 100.0 * n.n / q.d AS f
         FROM (SELECT edition, county_code, common_name, count(DISTINCT group_id) AS n FROM done GROUP BY 1, 2, 3) n
         JOIN qual q ON n.county_code IS NOT DISTINCT FROM q.county_code),
k AS (SELECT edition, count(DISTINCT coalesce(d.county_code, '<null>')) AS k FROM done d
      JOIN qual q ON d.county_code IS NOT DISTINCT FROM q.county_code GROUP BY 1)
SELECT f.edition::INTEGER AS edition, f.common_name, sum(f.f) / max(k.k) AS avg_freq
FROM freq f JOIN k USING (edition)
WHERE f.common_name IN ({', '.join("'" + n + "'" for n in params.TRACKED_SPECIES)})
GROUP BY f.edition, f.common_name"""

_ELIGIBLE = "all_species_reported = 1 AND duration_minutes >= 14"

TOP30_UPLOADERS_SQL = f"""{_prefix(NATIONAL.short_code, NATIONAL.edition, birders_only=True)},
{NAMES},
per AS (SELECT observer_id, count(DISTINCT sampling_event_identifier) AS lists FROM win
        WHERE {_ELIGIBLE} GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY lists DESC, observer_id COLLATE "C") AS rank FROM per)
SELECT rank::INTEGER AS rank, r.observer_id, n.full_name, lists::BIGINT AS lists
FROM ranked r LEFT JOIN names n USING (observer_id) WHERE rank <= 30"""

TOP_BIRDER_PER_STATE_SQL = f"""{_prefix(NATIONAL.short_code, NATIONAL.edition, birders_only=True)},
{NAMES},
per AS (SELECT state_code, observer_id, count(DISTINCT sampling_event_identifier) AS lists FROM win
        WHERE {_ELIGIBLE} AND state_code IS NOT NULL GROUP BY 1, 2),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state_code
                                   ORDER BY lists DESC, observer_id COLLATE "C") AS r FROM per) WHERE r = 1),
states AS ({_STATES})
SELECT coalesce(s.code, b.state_code) AS state_code, b.observer_id, n.full_name,
       coalesce(b.lists, 0)::BIGINT AS lists
FROM states s FULL JOIN best b ON s.code = b.state_code LEFT JOIN names n ON n.observer_id = b.observer_id"""

TOP_BIRDER_PER_COUNTRY_STATE_SQL = f"""{_prefix(MULTI.short_code, MULTI.edition, birders_only=True)},
{NAMES},
per AS (SELECT country, state_code, observer_id, count(DISTINCT sampling_event_identifier) AS lists FROM win
        WHERE {_ELIGIBLE} AND state_code IS NOT NULL GROUP BY 1, 2, 3),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country, state_code
                                   ORDER BY lists DESC, observer_id COLLATE "C") AS r FROM per) WHERE r = 1)
SELECT b.country, b.state_code, b.observer_id, n.full_name, b.lists::BIGINT AS lists
FROM best b LEFT JOIN names n USING (observer_id)"""

BIRDER_NAMES_BY_STATE_SQL = f"""{_prefix(NATIONAL.short_code, NATIONAL.edition)},
{NAMES},
people AS (SELECT DISTINCT w.state_code, w.observer_id, n.full_name FROM win w LEFT JOIN names n USING (observer_id))
SELECT state_code, CASE WHEN bool_or(full_name IS NULL) THEN NULL
                        ELSE string_agg(full_name, ', ' ORDER BY full_name COLLATE "C") END AS names,
       count(*)::BIGINT AS participants
FROM people GROUP BY state_code"""

_COUNTABLE = "category IN ('species', 'issf') AND (exotic_code IS NULL OR exotic_code <> 'X')"

SPECIES_LIST_SQL = f"""{_prefix(NATIONAL.short_code, NATIONAL.edition)}
SELECT s.common_name, t.sort_order::INTEGER AS sort_order
FROM (SELECT DISTINCT common_name FROM win WHERE {_COUNTABLE}) s
LEFT JOIN (SELECT english_name, min(sort_order) AS sort_order FROM taxonomy GROUP BY 1) t
  ON s.common_name = t.english_name"""

_PRIORITY = f"""sp AS (SELECT DISTINCT common_name FROM win WHERE {_COUNTABLE}),
named AS (SELECT sp.common_name, coalesce(nc.old_name, sp.common_name) AS old_name FROM sp
          LEFT JOIN (SELECT new_name, min(old_name) AS old_name FROM name_changes GROUP BY 1) nc
          ON nc.new_name = sp.common_name),
pr AS (SELECT old_name, arg_min(priority_status, (priority_status, endemic)) AS priority_status,
              arg_min(endemic, (priority_status, endemic)) AS endemic FROM priority_species GROUP BY 1),
listed AS (SELECT n.common_name, p.priority_status, p.endemic FROM named n LEFT JOIN pr p USING (old_name))"""

PRIORITY_SPECIES_LIST_SQL = f"""{_prefix(SIMPLE.short_code, SIMPLE.edition)},
{_PRIORITY}
SELECT common_name, priority_status, endemic FROM listed"""

NOTABLE_TOP10_SQL = f"""{_prefix(SIMPLE.short_code, SIMPLE.edition)},
{_PRIORITY},
ranked AS (SELECT common_name, endemic, row_number() OVER (ORDER BY endemic DESC NULLS LAST,
                                                           common_name COLLATE "C") AS rank
           FROM listed WHERE priority_status = 'High')
SELECT rank::INTEGER AS rank, common_name, endemic FROM ranked WHERE rank <= 10"""

UNIQUE_LOCALITIES_SQL = f"""{_prefix(NATIONAL.short_code, NATIONAL.edition)}
SELECT locality_id, latitude, longitude, count(DISTINCT sampling_event_identifier)::BIGINT AS lists
FROM win GROUP BY 1, 2, 3"""

BEST_WORST_DAY_SQL = f"""{_prefix(SIMPLE.short_code, SIMPLE.edition)},
per_day AS (SELECT observation_date, count(DISTINCT sampling_event_identifier) AS lists_all,
                   count(DISTINCT observer_id) AS participants FROM win GROUP BY 1),
long AS (SELECT observation_date, 'lists_all' AS metric, lists_all AS v FROM per_day
         UNION ALL SELECT observation_date, 'participants', participants FROM per_day),
span AS (SELECT metric, max(v) AS mx, min(v) AS mn, count(*) AS days FROM long GROUP BY 1)
SELECT l.metric, l.observation_date AS best_day, s.mx::BIGINT AS max_value, s.mn::BIGINT AS min_value,
       s.days::BIGINT AS days
FROM long l JOIN span s USING (metric) WHERE l.v = s.mx"""

YEARLY_METRICS_LONG_SQL = f"""WITH y AS ({STATS_BY_YEAR_SQL})
SELECT edition::INTEGER AS edition, metric, value::DOUBLE AS value FROM (
  SELECT edition, 'person_hours' AS metric, person_hours AS value FROM y
  UNION ALL SELECT edition, 'lists_all', lists_all FROM y
  UNION ALL SELECT edition, 'lists_unique', lists_unique FROM y
  UNION ALL SELECT edition, 'participants', participants FROM y
  UNION ALL SELECT edition, 'species', species FROM y)"""

_MEASURE_NAMES = ["species", "lists_all", "lists_unique", "lists_complete", "participants", "locations",
                  "person_hours"]


def _yoy(keys: list[str]) -> str:
    k = ", ".join(keys)
    ksel = f"{k}, " if keys else ""
    longs = "\n  UNION ALL ".join(f"SELECT {ksel}edition, '{m}' AS metric, {m}::DOUBLE AS v FROM y"
                                 for m in _MEASURE_NAMES)
    cur = params.CURRENT_EDITION
    if keys:
        base = f"(SELECT DISTINCT {k}, metric FROM long WHERE edition IN ({cur - 1}, {cur}))"
    else:
        base = "(SELECT unnest([" + ", ".join(f"'{m}'" for m in _MEASURE_NAMES) + "]) AS metric)"
    on = " AND ".join([f"b.{c} IS NOT DISTINCT FROM l.{c}" for c in keys] + ["b.metric = l.metric"])
    bsel = ", ".join(f"b.{c}" for c in keys) + (", " if keys else "")
    return f"""long AS ({longs}),
wide AS (SELECT {bsel}b.metric,
    coalesce(max(CASE WHEN l.edition = {cur - 1} THEN l.v END), 0.0) AS prev,
    coalesce(max(CASE WHEN l.edition = {cur} THEN l.v END), 0.0) AS cur
  FROM {base} b LEFT JOIN long l ON {on} GROUP BY {bsel}b.metric)
SELECT {ksel}metric, prev, cur, CASE WHEN prev = 0 THEN NULL ELSE 100.0 * (cur - prev) / prev END AS yoy FROM wide"""


YEAR_ON_YEAR_OVERALL_SQL = f"""WITH y AS ({MULTI_STATS_BY_YEAR_SQL}),
{_yoy([])}"""

YEAR_ON_YEAR_BY_COUNTRY_SQL = f"""WITH y AS ({STATS_BY_COUNTRY_YEAR_SQL}),
{_yoy(['country'])}"""

SNAPSHOT_QUALITY_REPORT_SQL = """WITH versions AS (
  SELECT global_unique_identifier, last_edited_date, count(*) AS c FROM observations GROUP BY 1, 2),
newest AS (SELECT global_unique_identifier, max(last_edited_date) AS m FROM versions GROUP BY 1),
k AS (SELECT sum(c - 1) AS exact_repeat,
             sum(CASE WHEN v.last_edited_date < n.m THEN c ELSE 0 END) AS revised
      FROM versions v JOIN newest n USING (global_unique_identifier)),
f AS (SELECT count(*) FILTER (WHERE county IS NOT NULL AND trim(county) = '') AS blank_county,
             count(*) FILTER (WHERE county IS NULL) AS null_county,
             count(*) FILTER (WHERE time_observations_started IS NULL OR time_observations_started = '') AS null_time,
             count(*) FILTER (WHERE observation_count = 'X') AS x_count,
             count(*) FILTER (WHERE breeding_code <> trim(breeding_code)) AS untrimmed_breeding,
             count(*) FILTER (WHERE observer_id NOT IN (SELECT observer_id FROM observers)) AS unknown_observer
      FROM observations)
SELECT 'exact_repeat' AS issue, exact_repeat::BIGINT AS rows FROM k
UNION ALL SELECT 'revised', revised::BIGINT FROM k
UNION ALL SELECT 'blank_county', blank_county::BIGINT FROM f
UNION ALL SELECT 'null_county', null_county::BIGINT FROM f
UNION ALL SELECT 'null_time', null_time::BIGINT FROM f
UNION ALL SELECT 'x_count', x_count::BIGINT FROM f
UNION ALL SELECT 'untrimmed_breeding', untrimmed_breeding::BIGINT FROM f
UNION ALL SELECT 'unknown_observer', unknown_observer::BIGINT FROM f"""

ACTIVE_SUBREGIONS_SQL = f"""{_prefix(SIMPLE.short_code, SIMPLE.edition)},
kids AS ({_STATES})
SELECT 'state' AS level,
  (SELECT count(*) FROM kids WHERE code IN (SELECT state_code FROM win WHERE state_code IS NOT NULL))::BIGINT
    AS active,
  (SELECT count(*) FROM kids)::BIGINT AS total"""

CHECKLIST_SUMMARY_SQL = f"""WITH {CLEAN}
SELECT sampling_event_identifier, min(observer_id) AS observer_id, min(observation_date) AS observation_date,
  min(locality_id) AS locality_id, min(protocol_type) AS protocol_type, min(duration_minutes) AS duration_minutes,
  min(number_observers) AS number_observers, min(all_species_reported) AS all_species_reported,
  min(coalesce(group_identifier, sampling_event_identifier)) AS group_id,
  count(DISTINCT CASE WHEN category IN ('species', 'issf') THEN common_name END)::BIGINT AS species
FROM clean GROUP BY 1"""

EVENT_DAY_CALENDAR_SQL = f"""WITH days AS (
  SELECT DISTINCT unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day_date
  FROM event_schedule WHERE short_code = '{NATIONAL.short_code}' AND edition = {NATIONAL.edition})
SELECT day_date, (row_number() OVER (ORDER BY day_date))::INTEGER AS day_no,
  CASE WHEN month(day_date) = 2 AND day(day_date) = 29 THEN NULL
       ELSE make_date(year(day_date) - 1, month(day_date), day(day_date)) END AS prev_year_date
FROM days"""


# Day tables of the simple event for its admin unit: the unit itself and each child code with rows.
_UNIT = params.EVENT_UNIT.get(SIMPLE.short_code, params.COUNTRY_CODE)
_TAGGED = f"""tagged AS (
  SELECT '{_UNIT}' AS region, * FROM win WHERE country_code = '{_UNIT}'
  UNION ALL
  SELECT state_code AS region, * FROM win WHERE country_code = '{_UNIT}' AND state_code IS NOT NULL),
days AS (
  SELECT observation_date, dense_rank() OVER (ORDER BY observation_date)::INTEGER AS day_no
  FROM (SELECT DISTINCT observation_date FROM tagged))"""

_DAY_MEASURES = """count(DISTINCT CASE WHEN category IN ('species', 'issf') THEN common_name END) AS species,
    count(DISTINCT sampling_event_identifier) AS lists_all,
    count(DISTINCT group_id) AS lists_unique,
    count(DISTINCT CASE WHEN all_species_reported = 1 THEN group_id END) AS lists_complete,
    count(DISTINCT observer_id) AS participants"""

PARTICIPATION_BY_DAY_SQL = f"""{_prefix(SIMPLE.short_code, SIMPLE.edition)},
{_TAGGED},
per AS (
  SELECT region, d.day_no, {_DAY_MEASURES}
  FROM tagged JOIN days d USING (observation_date) GROUP BY region, d.day_no
  UNION ALL
  SELECT region, 0 AS day_no, {_DAY_MEASURES}
  FROM tagged GROUP BY region),
long AS (
  UNPIVOT per ON species, lists_all, lists_unique, lists_complete, participants INTO NAME metric VALUE value),
grid AS (
  SELECT r.region, g.day_no, m.metric
  FROM (SELECT DISTINCT region FROM tagged) r,
       (SELECT unnest(generate_series(0, (SELECT coalesce(max(day_no), 0) FROM days))) AS day_no) g,
       (VALUES ('species'), ('lists_all'), ('lists_unique'), ('lists_complete'), ('participants')) m(metric))
SELECT g.region, g.metric, g.day_no::INTEGER AS day_no, coalesce(l.value, 0)::BIGINT AS value
FROM grid g LEFT JOIN long l ON l.region = g.region AND l.day_no = g.day_no AND l.metric = g.metric"""

SPECIES_PRESENCE_BY_DAY_SQL = f"""{_prefix(SIMPLE.short_code, SIMPLE.edition)},
{_TAGGED},
sp AS (SELECT * FROM tagged WHERE {_COUNTABLE}),
present AS (SELECT DISTINCT region, common_name, observation_date FROM sp),
named AS (SELECT region, common_name, count(DISTINCT group_id) AS n FROM sp
          WHERE all_species_reported = 1 GROUP BY region, common_name),
outings AS (SELECT region, count(DISTINCT group_id) AS d FROM tagged WHERE all_species_reported = 1 GROUP BY region)
SELECT p.region, p.common_name, d.day_no, t.sort_order::INTEGER AS sort_order,
       100.0 * n.n / o.d AS rep_freq
FROM present p JOIN days d USING (observation_date)
LEFT JOIN named n ON n.region = p.region AND n.common_name = p.common_name
LEFT JOIN outings o ON o.region = p.region
LEFT JOIN taxonomy t ON t.english_name = p.common_name"""


# Places and polygons: a point is covered by a district when it lies on an edge
# of one of its rings or inside one by the even-odd rule (x = longitude,
# y = latitude); a point covered twice takes the first (country, state, district).
_EDGES = """rings AS (
  SELECT country, state_name, district_name, ring, row_number() OVER () AS ring_no
  FROM (SELECT country, state_name, district_name, unnest(rings) AS ring FROM district_shapes)),
edges AS (
  SELECT country, state_name, district_name, ring_no,
         ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
  FROM (SELECT *, unnest(generate_series(1, len(ring) - 1)) AS i FROM rings))"""


def _located(points: str) -> str:
    """CTE ``located`` (locality_id, country, state_name, district_name) for the points CTE ``points``."""
    return f"""hits AS (
  SELECT p.locality_id, e.country, e.state_name, e.district_name, e.ring_no,
    bool_or((p.px - e.x1) * (e.y2 - e.y1) = (p.py - e.y1) * (e.x2 - e.x1)
            AND p.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
            AND p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge,
    count(*) FILTER (WHERE (e.y1 > p.py) <> (e.y2 > p.py)
            AND p.px < (e.x2 - e.x1) * (p.py - e.y1) / (e.y2 - e.y1) + e.x1) AS crossings
  FROM {points} p, edges e
  GROUP BY p.locality_id, e.country, e.state_name, e.district_name, e.ring_no),
covered AS (
  SELECT DISTINCT locality_id, country, state_name, district_name FROM hits WHERE on_edge OR crossings % 2 = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY locality_id ORDER BY country, state_name, district_name) AS rn
  FROM covered),
located AS (
  SELECT p.locality_id, r.country, r.state_name, r.district_name
  FROM {points} p LEFT JOIN ranked r ON r.locality_id = p.locality_id AND r.rn = 1)"""


POINT_IN_DISTRICT_SQL = f"""WITH {CLEAN},
pts AS (SELECT locality_id, min(longitude) AS px, min(latitude) AS py FROM clean GROUP BY locality_id),
{_EDGES},
{_located('pts')}
SELECT locality_id, district_name, state_name, country FROM located"""

_REGION_TABLE = "regions AS (SELECT state_name, min(region) AS region FROM national_regions GROUP BY state_name)"
_REGIONED = f"""pts AS (SELECT locality_id, min(longitude) AS px, min(latitude) AS py FROM win GROUP BY locality_id),
{_EDGES},
{_located('pts')},
{_REGION_TABLE},
rr AS (
  SELECT w.*, l.state_name, l.district_name, r.region
  FROM win w JOIN located l USING (locality_id)
  LEFT JOIN regions r ON r.state_name IS NOT DISTINCT FROM l.state_name)"""

REGION_ATTACH_SQL = f"""{_prefix(NATIONAL.short_code, NATIONAL.edition)},
{_REGIONED}
SELECT global_unique_identifier, state_name, district_name, region FROM rr"""

STATS_BY_REGION_SQL = f"""{_prefix(NATIONAL.short_code, NATIONAL.edition)},
{_REGIONED},
{_measures('rr', ['region'])}"""

# The same rows counted four times: overall, per state, per district and per report region.
STATS_BY_LEVEL_SQL = f"""{_prefix(NATIONAL.short_code, NATIONAL.edition)},
{_REGIONED},
levels AS (
  SELECT 'all' AS level, NULL AS state_code, NULL AS county_code, NULL AS region, * EXCLUDE (state_code, county_code, region) FROM rr
  UNION ALL BY NAME SELECT 'state' AS level, NULL AS county_code, NULL AS region, * EXCLUDE (county_code, region) FROM rr
  UNION ALL BY NAME SELECT 'district' AS level, NULL AS state_code, NULL AS region, * EXCLUDE (state_code, region) FROM rr
  UNION ALL BY NAME SELECT 'region' AS level, NULL AS state_code, NULL AS county_code, * EXCLUDE (state_code, county_code) FROM rr),
{_measures('levels', ['level', 'state_code', 'county_code', 'region'])}"""

STATE_COVERAGE_SQL = f"""{_prefix(MULTI.short_code, MULTI.edition)},
pts AS (SELECT locality_id, min(longitude) AS px, min(latitude) AS py FROM win GROUP BY locality_id),
{_EDGES},
{_located('pts')},
total AS (SELECT country, count(DISTINCT state_name) AS total FROM district_shapes GROUP BY country),
reported AS (SELECT country, count(DISTINCT state_name) AS reported FROM located
             WHERE state_name IS NOT NULL GROUP BY country)
SELECT t.country, coalesce(r.reported, 0)::BIGINT AS reported, t.total::BIGINT AS total,
       100.0 * coalesce(r.reported, 0) / t.total AS share
FROM total t LEFT JOIN reported r USING (country)"""

_DISTRICT_BREAKS = """CASE
    WHEN m BETWEEN 0 AND 200 THEN [0, 1, 10, 40, 100]
    WHEN m BETWEEN 200 AND 500 THEN [0, 1, 20, 50, 150]
    WHEN m BETWEEN 500 AND 1000 THEN [0, 1, 30, 100, 200, 400]
    WHEN m BETWEEN 1000 AND 2000 THEN [0, 1, 10, 50, 100, 250, 1000]
    WHEN m BETWEEN 2000 AND 4000 THEN [0, 1, 30, 80, 200, 500, 1000, 2000]
    WHEN m BETWEEN 4000 AND 8000 THEN [0, 1, 30, 100, 200, 500, 1000, 2000, 4000]
    ELSE [0, 1, 50, 200, 500, 1000, 3000, 6000] END"""

# Checklists per district polygon (0 without rows) with the map class: the break
# list is chosen by the largest total m (first fitting row, ends inclusive), m appended.
DISTRICT_MAP_CLASSES_SQL = f"""{_prefix(NATIONAL.short_code, NATIONAL.edition)},
pts AS (SELECT locality_id, min(longitude) AS px, min(latitude) AS py FROM win GROUP BY locality_id),
{_EDGES},
{_located('pts')},
per AS (
  SELECT l.country, l.state_name, l.district_name, count(DISTINCT w.sampling_event_identifier) AS lists
  FROM win w JOIN located l USING (locality_id) WHERE l.district_name IS NOT NULL
  GROUP BY l.country, l.state_name, l.district_name),
tot AS (
  SELECT d.country, d.state_name, d.district_name, coalesce(p.lists, 0) AS lists
  FROM (SELECT DISTINCT country, state_name, district_name FROM district_shapes) d
  LEFT JOIN per p USING (country, state_name, district_name)),
top AS (SELECT max(lists) AS m FROM tot),
breaks AS (
  SELECT list_append({_DISTRICT_BREAKS}, m) AS b
  FROM top)
SELECT t.country, t.state_name, t.district_name, t.lists::BIGINT AS lists,
       list_max(list_filter(b.b, lambda x: x <= t.lists))::BIGINT AS class_low
FROM tot t, breaks b"""

# Top five names per report region (region of the polygon state of each place)
# by frequency averaged over the region's qualifying districts. A district lying in
# two regions counts in each with the outings there, out of all of its outings.
TOP_SPECIES_BY_REGION_SQL = f"""{_prefix(NATIONAL.short_code, NATIONAL.edition)},
{_REGIONED},
done AS (SELECT * FROM rr WHERE all_species_reported = 1),
qual AS (SELECT county_code, count(DISTINCT group_id) AS d FROM done GROUP BY 1 HAVING count(DISTINCT group_id) > 10),
inside AS (SELECT d.region, d.common_name, d.group_id, q.county_code, q.d
           FROM done d JOIN qual q ON d.county_code IS NOT DISTINCT FROM q.county_code),
k AS (SELECT region, count(*) AS k FROM (SELECT DISTINCT region, county_code FROM inside) GROUP BY region),
freq AS (SELECT region, common_name, 100.0 * count(DISTINCT group_id) / max(d) AS f
         FROM inside GROUP BY region, county_code, common_name),
avg AS (SELECT f.region, f.common_name, sum(f.f) / max(k.k) AS avg_freq
        FROM freq f JOIN k ON f.region IS NOT DISTINCT FROM k.region GROUP BY f.region, f.common_name),
top5 AS (SELECT *, row_number() OVER (
  PARTITION BY region ORDER BY round(avg_freq, 9) DESC, common_name COLLATE "C") AS rank FROM avg)
SELECT region, rank::INTEGER AS rank, common_name, avg_freq FROM top5 WHERE rank <= 5"""

# Running tally of the national event: per state, checklists and birders of the
# clean rows dated in the window (no account is left out of a live count).
LIVE_EVENT_TALLY_SQL = f"""WITH {CLEAN}
SELECT state_code, count(DISTINCT sampling_event_identifier)::BIGINT AS lists_all,
       count(DISTINCT observer_id)::BIGINT AS participants
FROM clean c
WHERE state_code IS NOT NULL AND EXISTS (
  SELECT 1 FROM event_schedule s WHERE s.short_code = '{NATIONAL.short_code}' AND s.edition = {NATIONAL.edition}
    AND c.observation_date BETWEEN s.start_date AND s.end_date)
GROUP BY state_code"""

# Rows of the mountain event whose place lies in a state that takes part as a
# whole, or in a listed district.
MULTIREGIONAL_SCOPE_SQL = f"""{_prefix(MULTI.short_code, MULTI.edition)},
pts AS (SELECT locality_id, min(longitude) AS px, min(latitude) AS py FROM win GROUP BY locality_id),
{_EDGES},
{_located('pts')}
SELECT w.global_unique_identifier, l.country, l.state_name, l.district_name
FROM win w JOIN located l USING (locality_id)
WHERE l.state_name IN (SELECT state_name FROM mountain_districts WHERE whole_state = 1)
  OR (l.state_name, l.district_name) IN (SELECT (state_name, district_name) FROM mountain_districts WHERE whole_state = 0)"""

_TEXT = ["global_unique_identifier", "sampling_event_identifier", "observer_id", "common_name", "category",
         "observation_count", "county", "time_observations_started", "group_identifier"]
_BLANK_FREE = ",\n    ".join(f"CASE WHEN trim({c}) = '' THEN NULL ELSE {c} END AS {c}" for c in _TEXT)

# The clean table an ingest writes: blank text as null, breeding codes trimmed,
# rows with every required field, latest edit per record.
SNAPSHOT_INGEST_SQL = f"""WITH norm AS (
  SELECT {_BLANK_FREE},
    trim(CASE WHEN trim(breeding_code) = '' THEN NULL ELSE breeding_code END) AS breeding_code,
    last_edited_date, observation_date
  FROM observations),
kept AS (
  SELECT * FROM norm WHERE global_unique_identifier IS NOT NULL AND sampling_event_identifier IS NOT NULL
    AND observer_id IS NOT NULL AND observation_date IS NOT NULL),
latest AS (
  SELECT DISTINCT k.* FROM kept k
  JOIN (SELECT global_unique_identifier AS g, max(last_edited_date) AS m FROM kept GROUP BY 1) x
    ON k.global_unique_identifier = x.g AND k.last_edited_date = x.m)
SELECT global_unique_identifier, sampling_event_identifier, observer_id, common_name, category, observation_count,
  breeding_code, county, time_observations_started, last_edited_date, observation_date,
  year(observation_date)::INTEGER AS year, month(observation_date)::INTEGER AS month,
  coalesce(group_identifier, sampling_event_identifier) AS group_id
FROM latest"""

# The record table after streaming every row through the upsert: latest edit per record.
SNAPSHOT_STREAM_MERGE_SQL = f"""WITH {CLEAN}
SELECT DISTINCT global_unique_identifier, last_edited_date, observation_count, sampling_event_identifier FROM clean"""

# Each national report region with its member districts (copies of a polygon
# row once) and all their rings in (country, state, district) order.
REGION_GEOMETRY_SQL = f"""WITH {_REGION_TABLE},
tagged AS (
  SELECT DISTINCT d.country, d.state_name, d.district_name, d.rings, r.region
  FROM district_shapes d LEFT JOIN regions r ON r.state_name = d.state_name)
SELECT region, count(DISTINCT (country, state_name, district_name))::BIGINT AS districts,
       flatten(list(rings ORDER BY country, state_name, district_name, rings)) AS rings
FROM tagged GROUP BY region"""

# Checklists per polygon state of the mountain event (0 without rows) with the
# multi-country state map class from the second break table.
STATE_MAP_CLASSES_SQL = f"""{_prefix(MULTI.short_code, MULTI.edition)},
pts AS (SELECT locality_id, min(longitude) AS px, min(latitude) AS py FROM win GROUP BY locality_id),
{_EDGES},
{_located('pts')},
per AS (
  SELECT l.country, l.state_name, count(DISTINCT w.sampling_event_identifier) AS lists
  FROM win w JOIN located l USING (locality_id) WHERE l.district_name IS NOT NULL
  GROUP BY l.country, l.state_name),
tot AS (
  SELECT d.country, d.state_name, coalesce(p.lists, 0) AS lists
  FROM (SELECT DISTINCT country, state_name FROM district_shapes) d
  LEFT JOIN per p USING (country, state_name)),
top AS (SELECT max(lists) AS m FROM tot),
breaks AS (
  SELECT list_append(CASE
    WHEN m BETWEEN 0 AND 200 THEN [0, 1, 10, 40, 100]
    WHEN m BETWEEN 200 AND 500 THEN [0, 1, 20, 50, 150]
    WHEN m BETWEEN 500 AND 1000 THEN [0, 30, 100, 200, 400]
    WHEN m BETWEEN 1000 AND 2000 THEN [0, 10, 50, 100, 250, 1000]
    WHEN m BETWEEN 2000 AND 4000 THEN [0, 30, 80, 200, 500, 1000, 2000]
    WHEN m BETWEEN 4000 AND 8000 THEN [0, 30, 100, 200, 500, 1000, 2000, 4000]
    ELSE [0, 50, 200, 500, 1000, 3000, 6000] END, m) AS b
  FROM top)
SELECT t.country, t.state_name, t.lists::BIGINT AS lists,
       list_max(list_filter(b.b, lambda x: x <= t.lists))::BIGINT AS class_low
FROM tot t, breaks b"""

# Checklists per registered campus with rows, with the campus map class: no
# class while the largest campus total is below 200.
CAMPUS_MAP_CLASSES_SQL = f"""{_prefix(NATIONAL.short_code, NATIONAL.edition)},
{_CAMPUS_WIN},
tot AS (SELECT campus, count(DISTINCT sampling_event_identifier) AS lists FROM cw GROUP BY campus),
top AS (SELECT max(lists) AS m FROM tot),
breaks AS (
  SELECT CASE WHEN m >= 200 THEN list_append(CASE
    WHEN m BETWEEN 200 AND 300 THEN [0, 20, 50, 90, 150]
    WHEN m BETWEEN 300 AND 500 THEN [0, 30, 80, 150, 250]
    WHEN m BETWEEN 500 AND 1000 THEN [0, 30, 100, 200, 400]
    WHEN m BETWEEN 1000 AND 2000 THEN [0, 10, 50, 100, 250, 1000]
    WHEN m BETWEEN 2000 AND 4000 THEN [0, 30, 80, 200, 500, 1000, 2000]
    WHEN m BETWEEN 4000 AND 8000 THEN [0, 30, 100, 200, 500, 1000, 2000, 4000]
    WHEN m >= 8000 THEN [0, 50, 200, 500, 1000, 3000, 6000] END, m) END AS b
  FROM top)
SELECT t.campus, t.lists::BIGINT AS lists,
       list_max(list_filter(b.b, lambda x: x <= t.lists))::BIGINT AS class_low
FROM tot t, breaks b"""

# The children of the simple event's unit (states of the country) ranked by
# complete outings and by species, with the counts of every day that has rows.
REGION_RANKING_SQL = f"""{_prefix(SIMPLE.short_code, SIMPLE.edition)},
mine AS (SELECT w.*, u.code, u.name FROM win w JOIN admin_units u ON u.code = w.state_code AND u.code LIKE 'IN-%'),
items AS (
  SELECT 'checklists' AS metric, code, name, observation_date AS day,
    CASE WHEN all_species_reported = 1 THEN group_id END AS item FROM mine
  UNION ALL
  SELECT 'species', code, name, observation_date,
    CASE WHEN category IN ('species', 'issf') THEN common_name END FROM mine),
days AS (SELECT DISTINCT day FROM items),
daily AS (
  SELECT i.metric, i.code, d.day, count(DISTINCT CASE WHEN i.day = d.day THEN i.item END) AS n
  FROM items i CROSS JOIN days d GROUP BY ALL),
totals AS (SELECT metric, code, name, count(DISTINCT item) AS value FROM items GROUP BY ALL)
SELECT t.metric, row_number() OVER (PARTITION BY t.metric ORDER BY t.value DESC, t.code)::INTEGER AS rank,
  t.code AS region, t.name AS region_name, t.value,
  (SELECT list(n ORDER BY day) FROM daily d WHERE d.metric = t.metric AND d.code = t.code) AS by_day
FROM totals t"""

# New, staying and returning birders per edition of the national count.
BIRDER_RETENTION_SQL = f"""WITH {CLEAN},
{EXCLUDED_ALL},
{_editions(NATIONAL.short_code)},
seen AS (SELECT DISTINCT edition, observer_id FROM win),
last AS (SELECT edition, (SELECT max(edition) FROM seen p WHERE p.edition < s.edition) AS previous
         FROM (SELECT DISTINCT edition FROM seen) s),
marked AS (
  SELECT s.edition, (SELECT min(edition) FROM seen f WHERE f.observer_id = s.observer_id) = s.edition AS is_new,
    EXISTS (SELECT 1 FROM seen p WHERE p.observer_id = s.observer_id AND p.edition = l.previous) AS was_there
  FROM seen s JOIN last l USING (edition))
SELECT edition, count(*) AS participants, count(*) FILTER (is_new) AS newcomers, count(*) FILTER (was_there) AS stayed,
  count(*) FILTER (NOT is_new AND NOT was_there) AS came_back
FROM marked GROUP BY edition"""

# Species that the national count found in a state with no earlier record there.
STATE_FIRST_RECORDS_SQL = f"""{_prefix(NATIONAL.short_code, NATIONAL.edition)}
SELECT state_code, common_name, min(observation_date) AS first_date, count(DISTINCT sampling_event_identifier) AS lists
FROM win w
WHERE category = 'species' AND exotic_code IS DISTINCT FROM 'X' AND NOT EXISTS (
  SELECT 1 FROM clean c WHERE c.state_code = w.state_code AND c.common_name = w.common_name AND c.category = 'species'
    AND c.exotic_code IS DISTINCT FROM 'X' AND c.observation_date < (
      SELECT min(start_date) FROM event_schedule WHERE short_code = '{NATIONAL.short_code}' AND edition = {NATIONAL.edition}))
GROUP BY state_code, common_name"""

# Species, checklists and birders of each event, from the versions current at the last release and now.
_MOMENTS = f"""versions AS (
  SELECT DISTINCT o.*, x.now, x.before FROM observations o
  JOIN (SELECT global_unique_identifier AS g, max(last_edited_date) AS now,
               max(last_edited_date) FILTER (last_edited_date <= TIMESTAMPTZ '{params.LAST_RELEASE}+00') AS before
        FROM observations GROUP BY 1) x ON o.global_unique_identifier = x.g)"""


def _figures(moment: str, flag: str) -> str:
    return f"""{moment} AS (
  SELECT s.short_code, s.type_code, s.edition,
         count(DISTINCT CASE WHEN category IN ('species', 'issf') THEN common_name END) AS species,
         count(DISTINCT sampling_event_identifier) AS lists, count(DISTINCT observer_id) AS participants
  FROM versions v JOIN event_schedule s ON v.observation_date BETWEEN s.start_date AND s.end_date
  WHERE v.last_edited_date = v.{flag} AND v.observer_id NOT IN (SELECT observer_id FROM excluded)
  GROUP BY 1, 2, 3)"""


REPORT_RESTATEMENT_SQL = f"""WITH {EXCLUDED},
{_MOMENTS},
{_figures('past', 'before')},
{_figures('present', 'now')}
SELECT n.short_code, n.type_code, n.edition::INTEGER AS edition,
       coalesce(p.species, 0) AS species_then, n.species AS species_now,
       coalesce(p.lists, 0) AS lists_then, n.lists AS lists_now,
       coalesce(p.participants, 0) AS participants_then, n.participants AS participants_now,
       (coalesce(p.species, 0), coalesce(p.lists, 0), coalesce(p.participants, 0))
         <> (n.species, n.lists, n.participants) AS changed
FROM present n LEFT JOIN past p ON p.short_code = n.short_code AND p.edition = n.edition
  AND p.type_code IS NOT DISTINCT FROM n.type_code"""

# Districts and states of the polygons with the national event's figures, map class and sorted distinct rings.
MAP_LAYERS_SQL = f"""{_prefix(NATIONAL.short_code, NATIONAL.edition)},
pts AS (SELECT locality_id, min(longitude) AS px, min(latitude) AS py FROM win GROUP BY locality_id),
{_EDGES},
{_located('pts')},
levels AS (SELECT unnest(['district', 'state']) AS level),
units AS (
  SELECT level, country, state_name, CASE level WHEN 'district' THEN district_name END AS district_name,
         list_sort(list(DISTINCT ring)) AS rings
  FROM (SELECT country, state_name, district_name, unnest(rings) AS ring FROM district_shapes), levels
  GROUP BY 1, 2, 3, 4),
per AS (
  SELECT level, l.country, l.state_name, CASE level WHEN 'district' THEN l.district_name END AS district_name,
         count(DISTINCT CASE WHEN category IN ('species', 'issf') THEN common_name END) AS species,
         count(DISTINCT sampling_event_identifier) AS lists, count(DISTINCT observer_id) AS participants,
         count(DISTINCT locality_id) AS locations
  FROM win w JOIN located l USING (locality_id), levels WHERE l.district_name IS NOT NULL
  GROUP BY 1, 2, 3, 4),
tot AS (
  SELECT u.*, coalesce(species, 0) AS species, coalesce(lists, 0) AS lists,
         coalesce(participants, 0) AS participants, coalesce(locations, 0) AS locations
  FROM units u LEFT JOIN per p ON p.level = u.level AND p.country = u.country AND p.state_name = u.state_name
   AND p.district_name IS NOT DISTINCT FROM u.district_name),
breaks AS (SELECT level, {_DISTRICT_BREAKS} AS b FROM (SELECT level, max(lists) AS m FROM tot GROUP BY level))
SELECT t.level, t.country, t.state_name, t.district_name, t.species, t.lists, t.participants, t.locations,
       list_max(list_filter(b.b, lambda x: x <= t.lists))::BIGINT AS class_low, t.rings
FROM tot t JOIN breaks b USING (level)"""

# Map tiles of all clean rows: numbers from the west and north edge at each zoom level, kept on the map.
PLACE_MAP_TILES_SQL = f"""WITH {CLEAN},
placed AS (
  SELECT z::INTEGER AS zoom, sampling_event_identifier, locality_id, category, common_name,
    floor(power(2, z) * (longitude + 180) / 360) AS tx,
    floor(power(2, z) * (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2) AS ty
  FROM clean, generate_series(0, 12) AS levels(z))
SELECT zoom, greatest(0, least(power(2, zoom) - 1, tx))::INTEGER AS x, greatest(0, least(power(2, zoom) - 1, ty))::INTEGER AS y,
  count(DISTINCT sampling_event_identifier)::BIGINT AS lists, count(DISTINCT locality_id)::BIGINT AS places,
  count(DISTINCT CASE WHEN category IN ('species', 'issf') THEN common_name END)::BIGINT AS species
FROM placed GROUP BY ALL"""

# Birders whose first day ever is a day of the event, and those with a day in the days after its end.
EVENT_RECRUITS_SQL = f"""WITH {CLEAN},
{EXCLUDED_ALL},
dates AS (SELECT DISTINCT observer_id, observation_date AS d FROM clean WHERE observer_id NOT IN (SELECT observer_id FROM excluded)),
first AS (SELECT observer_id, min(d) AS first FROM dates GROUP BY 1),
ends AS (SELECT short_code, type_code, edition, max(end_date) AS stop FROM event_schedule GROUP BY ALL),
part AS (
  SELECT DISTINCT s.short_code, s.type_code, s.edition, x.observer_id, f.first
  FROM event_schedule s JOIN dates x ON x.d BETWEEN s.start_date AND s.end_date JOIN first f USING (observer_id)),
flagged AS (
  SELECT p.*, e.stop, EXISTS (
      SELECT 1 FROM event_schedule s WHERE s.short_code = p.short_code AND s.type_code IS NOT DISTINCT FROM p.type_code
        AND s.edition = p.edition AND p.first BETWEEN s.start_date AND s.end_date) AS recruit,
    (SELECT min(x.d) - e.stop FROM dates x WHERE x.observer_id = p.observer_id AND x.d > e.stop) AS gap
  FROM part p JOIN ends e ON e.short_code = p.short_code AND e.type_code IS NOT DISTINCT FROM p.type_code AND e.edition = p.edition),
last AS (SELECT max(observation_date) AS last FROM clean)
SELECT short_code, type_code, edition, count(*)::BIGINT AS participants, count(*) FILTER (WHERE recruit)::BIGINT AS recruits,
  {", ".join(f"CASE WHEN any_value(stop) + {n} <= any_value(last) THEN count(*) FILTER (WHERE recruit AND gap <= {n}) END::BIGINT AS active_{n}"
             for n in (30, 90, 365))}
FROM flagged, last GROUP BY short_code, type_code, edition"""

# Pairs of one account's checklists that overlap in time, more than 50 km apart.
SHARED_ACCOUNT_SUSPECTS_SQL = f"""WITH {CLEAN},
lists AS (
  SELECT sampling_event_identifier AS id, min(observer_id) AS observer_id, radians(min(latitude)) AS lat, radians(min(longitude)) AS lon,
    min(observation_date) + max(nullif(time_observations_started, ''))::TIME AS a, max(duration_minutes) AS minutes
  FROM clean GROUP BY 1),
timed AS (SELECT *, a + to_minutes(minutes) AS b FROM lists WHERE a IS NOT NULL AND minutes IS NOT NULL),
pairs AS (
  SELECT x.observer_id, x.id AS one, y.id AS other, 2 * 6371 * asin(sqrt(
    power(sin((y.lat - x.lat) / 2), 2) + cos(x.lat) * cos(y.lat) * power(sin((y.lon - x.lon) / 2), 2))) AS km
  FROM timed x JOIN timed y ON x.observer_id = y.observer_id AND x.id < y.id AND x.a < y.b AND y.a < x.b),
far AS (SELECT * FROM pairs WHERE km > 50)
SELECT observer_id, count(*)::BIGINT AS clashes,
  (SELECT count(DISTINCT id) FROM (SELECT unnest([g.one, g.other]) AS id FROM far g WHERE g.observer_id = far.observer_id))::BIGINT AS lists,
  max(km) AS farthest_km, observer_id IN (SELECT observer_id FROM group_accounts WHERE ga_1 = 1 OR ga_2 = 1) AS listed
FROM far GROUP BY observer_id"""

# Each campus as the tables above give it, with the points of its rows.
CAMPUS_REPORT_SQL = f"""WITH s AS ({STATS_BY_CAMPUS_SQL}),
c AS ({CAMPUS_MOST_COMMON_SQL}),
m AS ({CAMPUS_MAP_CLASSES_SQL}),
p AS ({_prefix(NATIONAL.short_code, NATIONAL.edition)},
  {_CAMPUS_WIN}
  SELECT campus, list_sort(list_distinct(list({{'x': longitude, 'y': latitude}}))) AS points FROM cw GROUP BY campus)
SELECT campus, s.species, s.lists_all, s.lists_unique, s.participants, c.common_name AS most_common, m.class_low, p.points
FROM s LEFT JOIN c USING (campus) LEFT JOIN m USING (campus) JOIN p USING (campus)"""
