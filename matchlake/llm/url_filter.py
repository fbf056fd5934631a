"""URL filter: a short list of host and path rules, and a classifier for the addresses they leave open.

The classifier is a logistic regression on hashed character n-grams of host and
path. It is trained on a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.labelled import probability
from matchlake.sources.tables import read_table

#: Rule (host and path start) and verdict. A rule holds for subdomains too; the longest that fits decides.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# Made-up addresses of the kinds to keep out: gambling, medicine and adult spam, trackers, link farms, fraud.
BLOCKED = """
casino-gold.example/slots/bonus  www.lucky-casino.example/en/12  poker-win.example/play  big-win-slots.example/en/3
free-casino.example/spins  bets-online.example/odds/7  www.sport-bets.example/en/44  free-bet.example/bonus
win-money-now.example/claim  jackpot-winner.example/de/9  cheap-viagra.example/buy  pills-shop.example/order/81
www.cheap-meds.example/en/5  diet-pills.example/fr/60  no-prescription-pills.example/cart  buy-pills.example/es/2
xxx-videos.example/hot  adult-cams.example/live  free-porn.example/tube/8  hot-singles.example/meet
ads-server.example/banner  ad-track.example/pixel.gif  track-clicks.example/r/99  www.ads-click.example/en/6
tracker-ads.example/count  popup-ads.example/show  spam-links.example/list/4  link-farm.example/en/70
seo-farm.example/backlinks  content-farm.example/de/31  spam-blog.example/post/5  www.spam-mail.example/en/8
free-iphone-prize.example/claim  cheap-replica-watches.example/shop  cheap-loans.example/apply  fast-payday-loan.example/en/1
blog.casino-wins.example/en/3  m.casino-tips.example/fr/20  crack-keygen.example/download  free-warez.example/file/12  account-verify-login.example/bank  crypto-double.example/send
"""
# Made-up addresses of ordinary sites.
ALLOWED = """
www.daily-news.example/en/politics/12  news.example/world/2021/05  blog.garden.example/en/45  m.weather.example/de/9
city-library.example/catalogue/88  www.university.example/research/papers  docs.software.example/guide/install
blog.kitchen.example/recipes/soup  museum.example/fr/exhibitions  www.hospital.example/en/visitors  school.example/de/term
shop.books.example/en/novels/301  forum.cycling.example/thread/72  m.travel.example/es/77  history.example/en/960
www.government.example/forms/tax  blog.mountains.example/en/777  science.example/articles/18  music.example/fr/432
maps.example/en/474.html  www.theatre.example/en/618  cinema.example/es/384  blog.thornton.example/de/925
nature.example/en/519  theology.example/en/625.html  m.northern.example/en/9  www.tradition.example/en/148
garden.example/en/671  weather.example/de/252  library.example/en/471  blog.stories.example/fr/65
thistle.example/en/453  another.example/es/797  there.example/en/233  weathering.example/en/328
gathering.example/de/180  www.thread.example/en/334  m.others.example/en/25  northend.example/fr/438  interior.example/en/762
"""

_BUCKETS = 1 << 18
_SIZES = (3, 4, 5)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host, lower-cased, and path of a URL column; both empty for NULL or text without ``://``."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL."""
    fits = [F.when((F.concat(F.lit("."), host).endswith(f".{r.partition('/')[0]}"))
                   & path.startswith(f"/{r.partition('/')[2]}"), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def ngram_buckets(host: str, path: str) -> np.ndarray:
    """Distinct hashed n-grams of the host and of the path, each marked as such."""
    grams = {f"{kind}{part[i: i + n]}" for kind, part in (("h", f".{host}."), ("p", path))
             for n in _SIZES for i in range(len(part) - n + 1)}
    return np.fromiter((xxhash.xxh3_64_intdigest(g.encode()) % _BUCKETS for g in sorted(grams)), np.int64, len(grams))


def train(addresses: list[tuple[str, str]], labels: np.ndarray, ridge: float = 0.003) -> np.ndarray:
    """Weights of all buckets and, last, the constant. ``labels`` are 1 for addresses to block."""
    rows = [ngram_buckets(*a) for a in addresses]
    scale = [1 / np.sqrt(max(1, len(r))) for r in rows]
    w = np.zeros(_BUCKETS + 1)
    for _ in range(600):
        change = -ridge * w
        for r, s, y in zip(rows, scale, labels):
            miss = y - probability(w[r].sum() * s + w[-1])
            change[r] += miss * s
            change[-1] += miss
        w += 0.1 * change
    return w


def labelled_addresses() -> tuple[list[tuple[str, str]], np.ndarray]:
    """The small training table: (host, path) pairs and 1 for those to block.

    An empty address is among those to allow.
    """
    tables = BLOCKED.split(), ALLOWED.split()
    pairs = [(u.partition("/")[0], "/" + u.partition("/")[2]) for t in tables for u in t]
    return [*pairs, ("", "")], np.repeat([1.0, 0.0], [len(tables[0]), len(tables[1]) + 1])


def judge_urls(pages: DataFrame, weights: np.ndarray, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` of every row of ``pages``.

    The verdict is the rule's if one fits; otherwise ``block`` from a score of
    0.5. A NULL url or one without ``://`` has an empty host and path, and is
    scored like any other. Columns besides ``page_id`` and ``url`` are ignored.
    """
    host, path = address_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    kind = parts.schema["page_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_buckets(h, p) for h, p in zip(*(batch.column(c).to_pylist() for c in ("host", "path")))]
            score = [float(weights[r].sum() / np.sqrt(max(1, len(r))) + weights[-1]) for r in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(probability(np.array(score)))],
                                             ["page_id", "host", "path", "block_score"])

    scored = parts.mapInArrow(run, f"page_id {kind}, host string, path string, block_score double")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    decided = F.element_at(F.create_map(*[F.lit(x) for r in rules.items() for x in r]), F.col("rule"))
    return scored.withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(decided, F.when(F.col("block_score") >= 0.5, "block")
                                                      .otherwise("allow")).alias("verdict"), "block_score")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the address of every row of ``pages``."""
    return judge_urls(read_table(spark, sf_dir, "pages"), train(*labelled_addresses()), RULES)
