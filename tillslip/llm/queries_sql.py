"""Straightforward DuckDB reference implementations of the ``llm.queries`` reports that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower_sql(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


_WORDS_SQL = rf"regexp_extract_all({_ascii_lower_sql('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
with texts as (select doc_id, {_WORDS_SQL} as words from documents),
items as (
    select row_number() over () as item_no, item_id::varchar as item_id, words, least(len(words), 10) as width
    from (select item_id, {_WORDS_SQL} as words from benchmark) where len(words) > 0
),
item_windows as (
    select item_no, item_id, width, place as item_place, array_to_string(words[place + 1:place + width], ' ') as passage
    from (select *, unnest(range(len(words) - width + 1)) as place from items)
),
text_windows as (
    select doc_id, place, width, string_agg(word, ' ') over (
        partition by doc_id, width order by place rows between current row and width - 1 following
    ) as passage
    from (
        select *, unnest((select list(distinct width) from items)) as width
        from (select doc_id, unnest(words) as word, unnest(range(len(words))) as place from texts)
    )
),
hits as (
    select *, place - item_place as shift, place - row_number() over (
        partition by doc_id, item_no, place - item_place order by place
    ) as run_no
    from text_windows join item_windows using (width, passage)
),
covered as (
    select doc_id, count(distinct word_no) as n_hit, list_sort(list_distinct(list(item_id))) as item_ids
    from (select *, unnest(range(place, place + width)) as word_no from hits) group by doc_id
),
longest as (
    select doc_id, count(*) + width - 1 as match_words, min(place) as match_start
    from hits group by doc_id, item_no, shift, run_no, width
    qualify row_number() over (partition by doc_id order by match_words desc, match_start desc) = 1
)
select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(len(item_ids), 0) as n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) as items_sha256, n_hit is not null as contaminated,
    coalesce(match_words, 0) as longest_match_words, match_start as longest_match_start
from texts left join covered using (doc_id) left join longest using (doc_id)
"""

EXACT_DUPLICATES = """
select doc_id, max(doc_id) over copies as keep_id, count(*) over copies as group_size, doc_id = keep_id as kept,
    sha256(coalesce(text, '')) as text_sha256
from documents window copies as (partition by coalesce(text, ''))
"""

URL_VERDICTS = rf"""
with urls as (
    select page_id, {_ascii_lower_sql("regexp_extract(url, '://([^/?#]*)', 1)")} as host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') as path,
        {_ascii_lower_sql("regexp_extract(url, '://([^#]*)', 1)")} as address
    from pages
),
sites(verdict, site, prefix) as (
    values ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
patterns(pattern, expression) as (
    values ('||ads^', '^([^/?]*\.)?ads([^a-z0-9]|$)'), ('||spam^', '^([^/?]*\.)?spam([^a-z0-9]|$)'),
        ('^bets.', '(^|[^a-z0-9])bets\.'), ('^casino.', '(^|[^a-z0-9])casino\.'), ('^pills.', '(^|[^a-z0-9])pills\.'),
        ('/wp-login.php', '/wp-login\.php'), ('/cart^*add=', '(?s)/cart[^a-z0-9].*add='), ('.exe|', '\.exe$')
),
by_site as (
    select page_id, site || prefix as rule, verdict
    from urls join sites on ends_with('.' || host, '.' || site) and starts_with(path, prefix)
    qualify row_number() over (partition by page_id order by length(rule) desc) = 1
),
by_pattern as (
    select page_id, last(pattern order by length(pattern), pattern) as pattern
    from urls anti join by_site using (page_id) join patterns on regexp_matches(address, expression) group by page_id
)
select page_id, host, path, rule, coalesce(verdict, if(pattern is null, 'allow', 'block')) as verdict, pattern
from urls left join by_site using (page_id) left join by_pattern using (page_id)
"""
