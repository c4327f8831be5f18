-- Compares every two members directly, and follows chains of links by recursion.
WITH RECURSIVE sheet AS (
    SELECT DISTINCT trim(member_id) AS id,
        nullif(trim(regexp_replace(lower(full_name), '[^\p{L}\p{N}]+', ' ', 'g')), '') AS name,
        home_location AS club, coalesce(gender, '') AS gender, signup_date AS joined,
        CASE WHEN churn_date IS NOT NULL THEN greatest(churn_date, signup_date) END AS gone
    FROM member_sheet WHERE length(trim(member_id)) > 0
),
usable AS (
    SELECT *, list_sort(string_split(name, ' ')) AS words FROM sheet
    WHERE name IS NOT NULL AND club IS NOT NULL AND joined IS NOT NULL
),
letters AS (
    SELECT *, unnest(range(1, len(words) + 1)) AS pos FROM usable
),
shorter AS (
    SELECT *, unnest(range(1, length(words[pos]) + 1)) AS i FROM letters WHERE length(words[pos]) > 3
),
spelled AS (
    SELECT id, club, gender, joined, array_to_string(words, ' ') AS spelling FROM usable
    UNION
    SELECT id, club, gender, joined,
        array_to_string(list_sort(list_concat(words[:pos - 1], [words[pos][:i - 1] || words[pos][i + 1:]], words[pos + 1:])), ' ')
    FROM shorter
),
returned AS (
    SELECT a.id AS a, b.id AS b FROM usable a JOIN usable b USING (words, club, gender)
    WHERE a.id <> b.id AND NOT EXISTS (
        SELECT 1 FROM usable x JOIN usable y USING (words, club, gender)
        WHERE x.words = a.words AND x.club = a.club AND x.gender = a.gender
            AND (x.joined, coalesce(x.gone, DATE '9999-12-31')) < (y.joined, coalesce(y.gone, DATE '9999-12-31'))
            AND coalesce(x.gone, DATE '9999-12-31') > y.joined
    ) AND (SELECT count(DISTINCT (x.joined, x.gone)) FROM usable x
           WHERE x.words = a.words AND x.club = a.club AND x.gender = a.gender) > 1
),
links AS (
    SELECT a.id AS a, b.id AS b FROM spelled a JOIN spelled b USING (spelling, club, gender, joined) WHERE a.id <> b.id
    UNION
    SELECT a, b FROM returned
),
reached AS (
    SELECT a AS id, a AS other FROM links
    UNION
    SELECT r.id, l.b FROM reached r JOIN links l ON r.other = l.a
),
person AS (SELECT id, min(other) AS person_id FROM reached GROUP BY id),
total AS (
    SELECT person_id, count(DISTINCT id) AS ids, min(joined) AS person_joined,
        CASE WHEN count(*) = count(gone) THEN max(gone) END AS person_left
    FROM sheet JOIN person USING (id) GROUP BY person_id
)
SELECT id AS member_id, person_id, ids, person_joined, person_left FROM person JOIN total USING (person_id)
