"""URL filter: rules first, then a model over the letters of host and path.

The model is a logistic regression on hashed character n-grams, trained from a
small labelled URL table.  Everything runs as DataFrame operations in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Made-up addresses of sites that a text corpus should leave out: gambling,
#: adult content, pharmacy and loan spam, link farms, advert and tracking servers.
BLOCKED_URLS = """
casino-online.test/play best-casino.test/slots royal-casino-bonus.test/en/ casino24.test/roulette
win-big.test/jackpot winner-slots.test/en/spin poker-room.test/tables online-poker.test/de/ live-bets.test/odds
sports-bets.test/football bet-now.test/en/ free-spins.test/bonus freebets-today.test/ lotto-win.test/draw
adult-video.test/watch adult-chat.test/live hot-adult.test/en/ xxx-movies.test/new sex-cams.test/girls porn-tube.test/top
x-rated.test/clips escort-girls.test/city nude-pics.test/gallery
cheap-viagra.test/buy pills-online.test/order diet-pills.test/shop cheap-meds.test/en/ pharmacy-cheap.test/pills
buy-cialis.test/discount weight-loss-pills.test/offer cheap-watches.test/replica cheap-loans.test/apply
spam-links.test/page link-farm.test/directory seo-farm.test/links article-farm.test/spin spam-mail.test/list
free-gift.test/claim free-iphone.test/win payday-loans.test/fast get-rich.test/now crypto-double.test/invest
ads-server.test/banner ad-track.test/pixel track-clicks.test/go ads-network.test/serve tracker.test/beacon
popup-ads.test/show click-track.test/redirect adserver.test/track
"""
#: Made-up addresses of ordinary sites.
ALLOWED_URLS = """
city-library.test/catalogue news-daily.test/world/2024 garden-club.test/roses weather-today.test/forecast
www.university.test/research/papers blog.travel-notes.test/en/1024 m.recipes.test/soup/12.html history-museum.test/fr/88
science-letters.test/articles/42 www.town-hall.test/de/205 school-district.test/en/7 music-review.test/albums
blog.knitting.test/patterns m.railway.test/timetable open-source.test/docs/install mathforum.test/threads/991
www.hospital.test/contact film-archive.test/es/310 bird-watching.test/species m.theatre.test/en/55.html
blog.thornton.test/en/3100 other-things.test/en/8812 www.thistle.test/de/4431 station.test/en/52 m.theme.test/fr/9120
tradition.test/es/771 www.question.test/en/6050.html m.another.test/en/18200 blog.nation.test/fr/40321 then-and-now.test/en/15
motion.test/de/27718 www.thinking.test/en/399 north.test/en/12001 m.relation.test/es/6622 blog.further.test/en/505
there.test/en/30311 weather.test/de/1882 www.mountain.test/fr/2003 edition.test/en/9 m.healthy.test/en/43210
language.test/de/5150 www.river.test/es/88 blog.painting.test/en/761 bread.test/fr/34344 m.ocean.test/en/202.html
www.village.test/de/909 courses.test/en/1 law-review.test/articles/7 blog.running.test/en/818 parliament.test/sessions
statistics.test/tables/2023 www.orchestra.test/season harbour.test/en/65 philosophy.test/en/4004 blog.carpentry.test/en/12
"""


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, where the path begins as given."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: (url, label), label 1 for addresses to block.

    Each host also occurs with the subdomains and language folders that sites
    of either kind use, so that the model learns nothing from those.
    """
    usual = [("", "/"), ("www.", "/en/1024"), ("m.", "/de/77.html"), ("blog.", "/fr/508/"), ("", "/es/31")]
    rows = []
    for label, urls in ((1.0, BLOCKED_URLS), (0.0, ALLOWED_URLS)):
        for url in urls.split():
            host = url.partition("/")[0].removeprefix("www.").removeprefix("m.").removeprefix("blog.")
            rows += [(f"http://{url}", label), *((f"http://{before}{host}{path}", label) for before, path in usual)]
    return spark.createDataFrame(rows, "url string, label double").coalesce(1)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both empty where the URL is null or has no ``://``."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lowered, F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def letter_groups(host: Column, path: Column, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """Character n-grams of the host without its last label, and of the path, told apart.

    Numbers in a path are ids as a rule, so each counts as one sign.
    """

    def groups(text: Column, mark: str) -> list[Column]:
        return [
            F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))), lambda i, n=n: F.concat(F.lit(mark), F.substr(text, i, F.lit(n))))
            for n in sizes
        ]

    site = F.concat(F.lit("."), F.regexp_replace(host, r"\.[^.]*$", ""), F.lit("."))
    return F.concat(*groups(site, "h"), *groups(F.regexp_replace(path, "[0-9]+", "0"), "p"))


def train(labelled: DataFrame, features: int = 1 << 16, penalty: float = 0.002) -> PipelineModel:
    """Fit the model on a small table (url, label); rows with a null in either are left out."""
    host, path = host_and_path(F.col("url"))
    rows = labelled.dropna(subset=["url", "label"]).select(letter_groups(host, path).alias("groups"), "label")
    hashing = HashingTF(numFeatures=features, binary=True, inputCol="groups", outputCol="features")
    model = LogisticRegression(regParam=penalty, maxIter=100).fit(hashing.transform(rows))
    return PipelineModel([hashing, model])


def judge(pages: DataFrame, rules: list[Rule], model: PipelineModel, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict on every URL: the longest fitting rule's, else the model's.

    Returns the id column, ``host``, ``path``, ``rule`` (null where none fits)
    and ``verdict`` (``allow`` or ``block``).  URLs that are null or have no
    ``://`` have an empty host and path and are judged by the model like any
    other; repeated rows give repeated results; other columns are left out.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select("id", host.alias("host"), path.alias("path"))
    longest = sorted(rules, key=lambda rule: (-len(rule.name), rule.name))

    def fits(rule: Rule) -> Column:
        return ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)

    def chosen(field: str) -> Column:
        return reduce(lambda so_far, rule: F.when(fits(rule), F.lit(getattr(rule, field))).otherwise(so_far), reversed(longest), F.lit(None).cast("string"))

    ruled = rows.withColumns({"rule": chosen("name"), "ruled": chosen("verdict"), "groups": letter_groups(F.col("host"), F.col("path"))})
    guessed = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return model.transform(ruled).select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruled", guessed).alias("verdict"))
