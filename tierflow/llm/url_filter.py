"""Apply allow and block rules to page URLs and their aliases, using only DataFrame operations.

A URL that redirects to another URL, or declares it canonical, is an alias for the same content. These links between
normalised URLs form connected components, and a block on one member propagates to the whole component. An explicit
rule always takes precedence: an allowed URL stays allowed regardless of its aliases.

Groups are only aggregated, and the results are materialized before joining, so a skewed host or component can be
split across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.sql import case_when, literal
from tierflow.functions.text import ascii_lower
from tierflow.operators.graph import connected_components
from tierflow.sources.scratch import materialize_lookup, materialize

# Comments and scripts are matched only to skip the tags inside them.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_LINK_PATTERN = r"""(?is)\Alink(?=.*\srel\s*=\s*["']?\s*canonical\b).*\shref\s*=\s*("[^"]*|'[^']*|\S*)"""
_META_REFRESH_PATTERN = r"""(?is)\Ameta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"']*)"""

# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?:utm_\w*|fbclid|gclid|msclkid|ref)="


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, matched `rule`, `verdict` and any `blocked_alias` that caused it.

    `pages` has `page_id`, `url` and `html`, from which canonical links and meta refreshes are extracted. `redirects`
    optionally adds (`url`, `target`) pairs recorded by the crawler. `rules` has `host`, `path` and `verdict` (allow
    or block). A rule matches URLs on its host or any subdomain by path prefix. The longest rule wins, and ties
    resolve to allow. A page with no matching rule is blocked if any of its aliases is blocked, even an alias that
    is not in `pages`, and is allowed otherwise.

    A URL that is null or lacks `://` has an empty host and path and no aliases, and is allowed. Rules with a null
    host or an unknown verdict are ignored, and a null path matches every path. Each row of `pages` produces one
    output row, including duplicates and rows without an id. Empty input produces empty output.
    """
    tags = f"filter(regexp_extract_all(string(html), {literal(_HEAD_TAG_PATTERN)}, 1), tag -> tag != '')"
    target = f"concat({_regexp_extract('tag', _CANONICAL_LINK_PATTERN)}, {_regexp_extract('tag', _META_REFRESH_PATTERN)})"
    parsed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "coalesce(string(url), '') AS url",
        f"""array_remove(transform({tags}, tag -> replace(btrim({target}, '"\\' '), '&amp;', '&')), '') AS targets""",
    )
    parsed_pages = materialize(parsed_pages, "urls")
    links = parsed_pages.selectExpr("url", "explode(targets) AS target")
    if redirects is not None:
        links = links.union(redirects.selectExpr("string(url)", "string(target)"))
    links = links.selectExpr("url", f"{_resolve_url('target', 'url')} AS target")
    links = materialize(
        links.where(
            f"{_extract_host('url')} != '' AND {_extract_host('target')} != ''"
        ),
        "links",
    )

    urls = parsed_pages.select("url").union(
        links.selectExpr("explode(array(url, target))")
    )
    matched_urls = materialize(_match_rules(urls, rules), "ruled")
    components = connected_components(
        links.selectExpr(_normalise_url("url"), _normalise_url("target"))
    ).toDF("address", "root")
    blocked_roots = (
        _with_alias_root(matched_urls.where("verdict = 'block'"), components)
        .groupBy("root")
        .agg(F.expr("min(url) AS alias"))
    )
    return (
        _with_alias_root(
            parsed_pages.drop("targets").join(matched_urls, "url", "left"), components
        )
        .join(materialize(blocked_roots, "blocked"), "root", "left")
        .selectExpr(
            "page_id",
            f"{_extract_host('url')} AS host",
            f"{_path('url')} AS path",
            "rule",
            "coalesce(verdict, if(alias IS NULL, 'allow', 'block')) AS verdict",
            "if(verdict IS NULL, alias, NULL) AS blocked_alias",
        )
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority `rule` and its `verdict` for each distinct URL that matches a rule.

    The join keys are the URL's host suffixes and path prefixes. Only prefix lengths that occur in the host's rules
    are generated, which avoids comparing each URL with every rule for its host.
    """
    rules = rules.where("host != '' AND verdict IN ('allow', 'block')").selectExpr(
        f"{ascii_lower('host')} AS suffix", "coalesce(path, '') AS prefix", "verdict"
    )
    max_depth = rules.selectExpr(
        "coalesce(max(size(split(suffix, '[.]'))), 1)"
    ).first()[0]
    suffixes = f"array_distinct(transform(sequence(1, {max_depth}), labels -> substring_index(host, '.', -labels)))"
    prefix_lengths = rules.groupBy("suffix").agg(
        F.expr("collect_set(length(prefix)) AS lengths")
    )
    priority = "struct(length(suffix || prefix), verdict = 'allow', suffix || prefix AS rule, verdict)"
    return (
        urls.selectExpr(
            "url", f"{_extract_host('url')} AS host", f"{_path('url')} AS path"
        )
        .selectExpr("url", "path", f"explode({suffixes}) AS suffix")
        .join(materialize_lookup(prefix_lengths, "lengths"), "suffix")
        .selectExpr(
            "url",
            "suffix",
            "explode(array_distinct(transform(lengths, size -> left(path, size)))) AS prefix",
        )
        .join(materialize_lookup(rules.distinct(), "rules"), ["suffix", "prefix"])
        .groupBy("url")
        .agg(F.expr(f"max({priority}) AS best"))
        .select("url", "best.rule", "best.verdict")
    )


def _with_alias_root(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add `root`, the smallest normalised URL in the connected component of each row's URL."""
    joined = df.selectExpr("*", f"{_normalise_url('url')} AS address").join(
        components, "address", "left"
    )
    return joined.selectExpr(
        "* EXCEPT (address, root)", "coalesce(root, address) AS root"
    )


def _regexp_extract(text: str, pattern: str) -> str:
    return f"regexp_extract({text}, {literal(pattern)}, 1)"


def _extract_host(url: str) -> str:
    return ascii_lower(_regexp_extract(url, "://([^/?#]*)"))


def _path(url: str) -> str:
    return _regexp_extract(url, "://[^/?#]*([^?#]*)")


def _normalise_url(url: str) -> str:
    """Build SQL to strip a URL's scheme, `www.`, default port, trailing slash, tracking parameters and fragment."""
    host = (
        f"regexp_replace({_extract_host(url)}, {literal(r'\Awww\.|:(?:80|443)\z')}, '')"
    )
    params = f"split({_regexp_extract(url, r'\A[^?#]*\?([^#]*)')}, '&')"
    filtered_params = f"filter({params}, given -> given != '' AND NOT given RLIKE {literal(rf'\A{_TRACKING_PARAM_PATTERN}')})"
    return f"concat({host}, trim(TRAILING '/' FROM {_path(url)}), '?', array_join(sort_array({filtered_params}), '&'))"


def _resolve_url(target: str, base_url: str) -> str:
    """Build SQL to resolve `target` against `base_url`. Absolute URLs are unchanged."""
    origin = _regexp_extract(base_url, r"(?s)\A(.*?://[^/?#]*)")
    base_dir = f"if(startswith({target}, '/'), '', concat({_regexp_extract(_path(base_url), '(?s)(.*)/')}, '/'))"
    segments = f"split(substr(concat({base_dir}, {_regexp_extract(target, '([^?#]*)')}), 2), '/')"
    merge_expr = case_when(
        {
            "step = '..'": "slice(taken, 1, greatest(size(taken) - 1, 0))",
            "step = '.'": "taken",
        },
        "taken || array(step)",
    )
    resolved_segments = f"aggregate({segments}, CAST(array() AS array<string>), (taken, step) -> {merge_expr})"
    return case_when(
        {
            f"{target} RLIKE '^[A-Za-z][A-Za-z0-9+.-]*:'": target,
            f"startswith({target}, '//')": f"concat('https:', {target})",
            f"startswith({target}, '?')": f"concat({origin}, {_path(base_url)}, {target})",
            f"startswith({target}, '#') OR {target} = ''": base_url,
        },
        f"concat({origin}, '/', array_join({resolved_segments}, '/'), {_regexp_extract(target, '(?s)[^?#]*(.*)')})",
    )
