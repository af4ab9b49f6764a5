"""URL filtering by pattern rules that are looked up through their rarest literal token."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: A word of an address: letters or digits, each of which end the other.
WORD = "[A-Za-z]+|[0-9]+"


@dataclass(frozen=True)
class Rule:
    """A pattern (Java regular expression) over host and path, and words that any address it fits must hold."""

    name: str
    verdict: str
    pattern: str
    literals: tuple[str, ...]
    rank: int = 0


def place_rule(place: str, verdict: str) -> Rule:
    """A rule for a host with its subdomains and for paths that start alike, such as ``example.org/en/``."""
    host, slash, path = place.partition("/")
    whole = re.sub(r"(?:[A-Za-z]+|[0-9]+)$", "", place)
    return Rule(place, verdict, rf"^(?:[^/]*\.)?\Q{host}{slash}{path}\E", tuple(re.findall(WORD, whole)), rank=1)


def host_word_rule(word: str, verdict: str) -> Rule:
    """A rule for hosts that hold ``word`` between dots, hyphens and digits."""
    return Rule(word, verdict, rf"^[^/]*(?<![a-z])\Q{word}\E(?![a-z])", (word,))


#: Places with a fixed verdict.
PLACES = (place_rule("org/", "allow"), place_rule("example.org/es/", "block"), place_rule("example.org/en/1", "block"),
          place_rule("com/fr/", "allow"), place_rule("com/de/", "block"))
#: Words in host names of spam, gambling, pharmacy and adult sites, and of hosts that serve advertisements or track readers.
UNWANTED = tuple(host_word_rule(w, "block") for w in (
    "adserver", "adservers", "adservice", "ads", "adult", "adults", "advert", "advertising", "adverts", "bets", "betting", "casino", "casinos",
    "cams", "doubleclick", "erotic", "erotica", "escort", "escorts", "hentai", "loans", "lottery", "nude", "nudes", "nsfw", "pharma", "pills",
    "poker", "popunder", "porn", "porno", "replica", "retargeting", "sex", "sexy", "slots", "spam", "telemetry", "track", "tracker", "trackers",
    "tracking", "viagra", "warez", "webcams", "xxx"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.locate("://", url) + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], id_col: str = "page_id", url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``rank`` and ``verdict`` of every row.

    Of the rules that fit an address, those of highest rank count, and of these
    the longest name wins (the greater one if equally long).  If none fits,
    ``rule`` is null and the verdict is ``otherwise``.

    Each rule is filed under that of its literals which fewest addresses hold,
    so an address meets only rules filed under one of its own words, and only
    those run their pattern.  Addresses are judged once each, however many rows
    share them.  A null address has an empty host and path; repeated rows and
    null ids come back as they are.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.coalesce(F.col(url_col), F.lit("")))
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    places = rows.select("host", "path").distinct().withColumn("address", F.concat("host", "path"))
    words = places.select("host", "path", "address", F.explode(F.array_distinct(F.regexp_extract_all("address", F.lit(WORD), F.lit(0)))).alias("word"))

    table = spark.createDataFrame([(r.name, r.verdict, r.pattern, list(r.literals), r.rank) for r in rules],
                                  "rule string, verdict string, pattern string, literals array<string>, rank int")
    literals = table.select("rule", F.explode("literals").alias("word"))
    common = words.join(literals.select("word").distinct(), "word", "left_semi").groupBy("word").count()
    filed = (literals.join(common, "word", "left").groupBy("rule")
             .agg(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word")))
    index = table.drop("literals").join(filed, "rule")

    fits = words.join(index, "word").where(F.regexp_like("address", F.col("pattern")))
    best = fits.groupBy("host", "path").agg(F.max(F.struct("rank", F.length("rule").alias("size"), "rule", "verdict")).alias("best"))
    return rows.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", "best.rank", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
