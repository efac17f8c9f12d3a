"""Brute-force DuckDB reference queries for the corpus job results that SQL can express."""

from string import ascii_lowercase, ascii_uppercase

from wellcast.plans.shared_sql import render_per_column

_WORD = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TRANSLATE_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"

NEAR_DUPLICATE_GROUPS = f"""
    with recursive
    worded as (
        select doc_id, regexp_extract_all(translate(text, {_LOWERCASE_TRANSLATE_ARGS}), {_WORD}) as words
        from documents),
    shingles as materialized (
        select distinct doc_id, unnest([array_to_string(words[place:place + 1], ' ')
                                        for place in range(1, greatest(len(words), 2))]) as shingle
        from worded where len(words) > 0),
    sizes as (select doc_id, count(*) as size from shingles group by all),
    overlaps_ as (
        select one.doc_id, other.doc_id as other_id, count(*) as shared
        from shingles one join shingles other using (shingle) group by all),
    links as materialized (
        select doc_id, other_id
        from overlaps_ join sizes own using (doc_id)
        join (select doc_id as other_id, size from sizes) other using (other_id)
        where 100 * shared >= 80 * (own.size + other.size - shared)),
    reached(doc_id, other_id) as (
        select * from links
        union
        select reached.doc_id, links.other_id
        from reached join links on links.doc_id = reached.other_id)
    select doc_id, coalesce(any_value(size), 0) as n_shingles,
           coalesce(min(other_id), doc_id) as component_id, component_id = doc_id as kept
    from documents left join sizes using (doc_id) left join reached using (doc_id)
    group by doc_id"""

BASE_QUALITY_COUNTS = f"""
    with
    worded as (
        select doc_id, coalesce(text, '') as whole, regexp_extract_all(whole, {_WORD}) as words,
               [line for line in string_split(whole, chr(10)) if regexp_matches(line, {_WORD})]
                   as lines
        from documents),
    windows as (
        select doc_id, first, {render_per_column("lead(word, {0}) over onward", list("01234567"), " || ' ' || ")}
                   as content
        from (select doc_id, unnest(range(len(words))) as first, unnest(words) as word from worded)
        window onward as (partition by doc_id order by first)),
    repeated as (
        select doc_id, first from windows where content is not null
        qualify count(*) over (partition by doc_id, content) > 1),
    covered as (
        select doc_id, count(distinct place) as places
        from (select doc_id, unnest(range(first, first + 8)) as place from repeated) group by all)
    select doc_id, len(words) as n_words,
           coalesce(length(array_to_string(words, '')), 0) as word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) as n_symbols,
           len(lines) - len(list_distinct(lines)) as n_dup_lines,
           coalesce(places, 0) as n_repeat_words,
           n_words < 20 or 100 * n_repeat_words > 30 * n_words as base_failed
    from worded left join covered using (doc_id)"""

NEAREST_CODES = """
    with signs as (
        select vec_id, [coalesce(x > 0 and not isnan(x), false) for x in embedding] as bits
        from embeddings where embedding is not null),
    distances as (
        select query.vec_id as query_id, other.vec_id as neighbour_id,
               len([1 for pair in list_zip(query.bits, other.bits)
                    if coalesce(pair[1], false) != coalesce(pair[2], false)])::int as distance
        from signs query join signs other on query.vec_id % 20 = 0)
    select query_id,
           (row_number() over (partition by query_id order by distance, neighbour_id))::int as rank,
           neighbour_id, distance
    from distances qualify rank <= 10"""

MATCHING_URL_RULES = f"""
    with
    rules(domain, prefix) as (
        values ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'),
               ('com', '/de/')),
    located as (
        select page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) as host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
        from pages)
    select page_id, host, path, max_by(domain || prefix, length(domain || prefix)) as rule
    from located
    left join rules on ends_with('.' || host, '.' || domain) and starts_with(path, prefix)
    group by page_id, host, path"""
