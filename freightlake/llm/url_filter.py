"""URL filter whose block decisions follow redirects and canonical links.

A rule is a host, a path and a verdict. It fits its host and all subdomains if
the URL's path starts with the rule's; of several, the longest rule wins.

A page that no rule fits may be another address of one that a rule does fit.
Pages and the addresses that they name are nodes of a graph, joined by canonical
links, by refresh redirects, and by the redirects that sites use for spellings of
one address (scheme, ``www.``, a slash at the end, fragment, tracking
parameters). Within a connected component an allow rule has precedence: a page
without a rule is blocked if some address there is blocked by rule and none is
allowed by rule. A page's own rule always decides for that page.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
with A-Z lower-cased; the path is the rest up to ``?``, ``#`` or the end. Both
are empty for a null and for a text without ``://``.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.llm.components import components
from freightlake.llm.tables import saved

#: Rules by host and path, with whether the page is allowed.
RULES: dict[str, str] = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TRACKING = r"(?i)^(utm_[a-z]+|gclid|fbclid|ref)="


def host(url: Column) -> Column:
    """Host of a URL, lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def path(url: Column) -> Column:
    """Path of a URL, from its slash on."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def best_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # the last that fits is the longest
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def address(url: Column) -> Column:
    """One spelling for the addresses that sites redirect to each other; null without a host."""
    query = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_join(F.array_sort(F.filter(query, lambda x: (x != "") & ~x.rlike(_TRACKING))), "&")
    plain = F.concat(F.regexp_replace(host(url), r"^www\.", ""), F.regexp_replace(path(url), r"/+$", ""))
    return F.when(host(url) != "", F.concat_ws("?", plain, F.when(kept != "", kept)))


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` segments worked out; ``..`` at the top is ignored."""
    segments = F.split(F.regexp_replace(path, r"(/\.{1,2})$", "$1/"), "/")
    kept = F.aggregate(F.slice(segments, 2, F.size(segments)), F.array().cast("array<string>"), lambda done, x: (
        F.when(x == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(x == ".", done).otherwise(F.concat(done, F.array(x)))))
    return F.when(path.contains("/."), F.concat(F.lit("/"), F.array_join(kept, "/"))).otherwise(path)


def resolve(link: Column, url: Column) -> Column:
    """The whole URL that ``link`` means on the page ``url``; null for other schemes, such as ``mailto:``, and on a page without a host."""
    scheme, own = F.regexp_extract(url, r"(?s)^(.*?)://", 1), path(url)
    site = F.concat(scheme, F.lit("://"), host(url))
    target, rest = F.regexp_extract(link, r"(?s)^[^?#]*", 0), F.regexp_extract(link, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.when(own == "", "/").otherwise(F.regexp_extract(own, r"(?s)^.*/", 0))
    within = (F.when(target == "", own).when(target.startswith("/"), _without_dots(target))
              .otherwise(_without_dots(F.concat(folder, target))))
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
            .when((host(url) == "") | link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
            .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
            .otherwise(F.concat(site, within, rest)))


def named_addresses(html: Column, url: Column) -> Column:
    """URLs that a page names as its canonical address or refreshes to, relative ones resolved against the page's own."""
    tags = F.regexp_extract_all(html, F.lit(r"(?is)(<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>|<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>)"), 1)
    found = F.transform(tags, lambda x: F.coalesce(
        F.nullif(F.regexp_extract(x, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1), F.lit("")),
        F.regexp_extract(x, r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)))
    return F.filter(F.transform(F.filter(found, lambda x: x != ""), lambda x: resolve(x, url)), lambda x: x.isNotNull())


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of page_id, url and html."""
    judged = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), address(F.col("url")).alias("address"),
                          named_addresses(F.col("html"), F.col("url")).alias("names"))
    judged = judged.withColumn("rule", best_rule(F.col("host"), F.col("path"), rules))
    allowed = functools.reduce(lambda a, b: a | b, [F.col("rule") == r for r, v in rules.items() if v == "allow"], F.lit(False))
    judged = judged.withColumn("own", F.when(F.col("rule").isNotNull(), F.when(allowed, "allow").otherwise("block")))
    judged = saved(judged, "judged-pages")  # the pages' HTML is read once, here

    links = judged.select("address", F.explode("names").alias("url")).select("address", address(F.col("url")).alias("other"), "url")
    joined = components(links.select("address", "other")).withColumnRenamed("node", "address")
    target = best_rule(host(F.col("url")), path(F.col("url")), rules)
    said = judged.filter("own is not null").select("address", "own").union(
        links.select(F.col("other").alias("address"), target.alias("rule")).filter("rule is not null").select(
            "address", F.when(F.col("rule").isin([r for r, v in rules.items() if v == "allow"]), "allow").otherwise("block").alias("own")))
    whole = F.coalesce("component", "address")
    # "allow" sorts before "block", so the least verdict of a component gives allow rules precedence
    verdicts = (said.groupBy("address").agg(F.min("own").alias("own")).join(joined, "address", "left")
                .groupBy(whole.alias("component")).agg(F.min("own").alias("shared")))
    rest = judged.join(joined.select("address", F.col("component").alias("whole")), "address", "left")
    rest = rest.withColumn("component", F.coalesce("whole", "address")).join(verdicts, "component", "left")
    return rest.select("page_id", "host", "path", "rule", F.coalesce("own", "shared", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for every URL of the ``pages`` table under :data:`RULES`."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"), RULES)
