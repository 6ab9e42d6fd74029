"""Product recommendations from products that people buy one after the other.

Each purchase is linked to the next few of the same person, so links grow with
purchases and not with the square of a large buyer's basket.  Products linked
often are neighbours.  A product's chance to be a person's next one is its share
of all buyers, moved towards its share of the links of what the person bought.
How much those links count is learned from an earlier period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.ranking import numbered

OFFERS = 10
#: Later purchases that each purchase is linked to, and neighbours kept per product.
AHEAD, NEIGHBOURS = 5, 20
#: Links that a product's own ones are weighed against: the choices for :func:`best_doubt`.
DOUBTS = (30.0, 300.0, 3000.0)


def purchases(items: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Distinct (person, product, purchase time)."""
    orders = lifecycle.select("order_id", "customer_unique_id", "order_purchased_at").dropna()
    # Both sides are dealt by order once; repeats go there, before and after the join.
    orders, lines = (df.repartition("order_id").distinct() for df in (orders, items.select("order_id", "product_id")))
    return lines.join(orders, "order_id").select(
        "customer_unique_id", "product_id", "order_purchased_at").repartition("customer_unique_id").distinct()


def first_purchases(bought: DataFrame) -> DataFrame:
    return bought.groupBy("customer_unique_id", "product_id").agg(F.min("order_purchased_at").alias("first_at"))


def popular_products(firsts: DataFrame) -> DataFrame:
    """All products by their number of buyers: ``position`` from 1, ``product_id``,
    ``buyers`` and their ``share`` of all."""
    buyers = firsts.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    everyone = firsts.agg(F.count(F.lit(1)).alias("all"))
    return numbered(buyers, F.desc("buyers"), F.asc("product_id")).crossJoin(F.broadcast(everyone)).select(
        "position", "product_id", "buyers", (F.col("buyers") / F.col("all")).alias("share"))


def neighbours(firsts: DataFrame, popular: DataFrame) -> DataFrame:
    """The products most often bought next to each product: ``product_id``,
    ``neighbour_id``, their ``links``, all links of the product (``of``), and the
    neighbour's ``position`` and ``buyers`` among the popular products."""
    order = Window.partitionBy("customer_unique_id").orderBy("first_at", "product_id")
    next_ones = F.array_compact(F.array(*[F.lead("product_id", i).over(order) for i in range(1, AHEAD + 1)]))
    links = firsts.select("product_id", next_ones.alias("next")).select("product_id", F.explode("next").alias("other"))
    both = links.select(F.explode(F.array(
        F.struct("product_id", F.col("other").alias("neighbour_id")),
        F.struct(F.col("other").alias("product_id"), F.col("product_id").alias("neighbour_id")))).alias("e")).select("e.*")
    # Dealt by product, links are counted and ranked without moving again.
    counted = both.repartition("product_id").groupBy("product_id", "neighbour_id").agg(F.count(F.lit(1)).alias("links"))
    of = F.sum("links").over(Window.partitionBy("product_id"))
    best = Window.partitionBy("product_id").orderBy(F.desc("links"), "neighbour_id")
    kept = counted.select("*", of.alias("of"), F.row_number().over(best).alias("place")).where(F.col("place") <= NEIGHBOURS)
    return kept.join(popular.select(F.col("product_id").alias("neighbour_id"), "position", "buyers"), "neighbour_id").select(
        "product_id", "neighbour_id", "links", "of", "position", "buyers")


def _best_places(firsts: DataFrame, popular: DataFrame, near: DataFrame | None, doubts: tuple[float, ...]) -> DataFrame:
    """Products new to each person that are among the best ten for one of the
    ``doubts``: ``customer_unique_id``, ``product_id`` and their ``places``, one per doubt.

    Products go by their position among the popular ones, and each purchase carries
    its neighbours as short lists of numbers, so that rows move by person only once."""
    person = "customer_unique_id"
    catalogue = popular.select("product_id", F.col("position").cast("int").alias("own"))
    if near is None:
        none = F.array().cast("array<int>")
        catalogue = catalogue.select("*", F.lit(0).cast("long").alias("of"), none.alias("at"), none.alias("links"), none.alias("buyers"))
    else:
        close = near.groupBy("product_id").agg(F.first("of").alias("of"), F.collect_list(F.struct(
            F.col("position").cast("int").alias("at"), F.col("links").cast("int").alias("links"),
            F.col("buyers").cast("int").alias("buyers"))).alias("close"))
        catalogue = catalogue.join(close.select("product_id", "of", "close.at", "close.links", "close.buyers"), "product_id", "left")
    bought = firsts.select(person, "product_id").join(catalogue, "product_id").drop("product_id").repartition(person)

    # Of the most-bought products the first ten new ones will do.  They lie between
    # and after a person's own, none of them beyond the first n + 10.
    largest = firsts.groupBy(person).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    top = popular.where(F.col("position") <= largest + OFFERS).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "buyers"))), lambda p: p["buyers"]).alias("top"))
    known = popular.agg(F.sum("buyers").alias("all")).crossJoin(top)
    mine = Window.partitionBy(person)
    ranked = bought.select("*", F.row_number().over(mine.orderBy("own")).alias("nth"), F.lead("own").over(mine.orderBy("own")).alias("after"),
                           F.count(F.lit(1)).over(mine).alias("n")).crossJoin(F.broadcast(known))

    def between(low: Column, high: Column) -> Column:
        return F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))

    most = F.size("top")
    gap = between(F.col("own") + 1, F.least(F.col("after") - 1, F.col("nth") + OFFERS, most))
    start = F.when(F.col("nth") == 1, between(F.lit(1), F.least(F.col("own") - 1, F.lit(OFFERS), most))).otherwise(
        F.array().cast("array<int>"))

    def entry(at: Column, buyers: Column, links: Column | None = None, own: bool = False) -> Column:
        share = buyers / F.col("all")
        # Links count as the mean over what the person bought.
        linked = [F.lit(0.0) if links is None else (links - F.col("of") * share) / (F.col("of") + d) / F.col("n") for d in doubts]
        return F.struct(at.alias("at"), share.alias("share"), F.lit(own).alias("own"),
                        *[x.alias(f"linked_{i}") for i, x in enumerate(linked)])

    entries = F.concat(
        F.array(entry(F.col("own"), F.lit(0), own=True)),
        F.transform(F.concat(start, gap), lambda at: entry(at, F.element_at("top", at))),
        F.coalesce(F.transform(F.arrays_zip("at", "links", "buyers"), lambda c: entry(c["at"], c["buyers"], c["links"])), F.array()))
    new = ranked.select(person, F.explode(entries).alias("e")).select(person, "e.*").groupBy(person, "at").agg(
        F.max("share").alias("share"), F.max("own").alias("own"),
        *[F.sum(f"linked_{i}").alias(f"linked_{i}") for i in range(len(doubts))]).where(~F.col("own"))
    places = [F.row_number().over(mine.orderBy(F.desc(F.col("share") + F.col(f"linked_{i}")), "at")).cast("long")
              for i in range(len(doubts))]
    best = new.select(person, F.col("at").cast("long").alias("position"), F.array(*places).alias("places")).where(
        F.array_min("places") <= OFFERS)
    return best.join(popular.select("position", "product_id"), "position").select(person, "product_id", "places")


def recommend(firsts: DataFrame, popular: DataFrame, near: DataFrame | None = None, doubt: float = DOUBTS[-1]) -> DataFrame:
    """Ten products new to each person of ``firsts``: ``customer_unique_id``,
    ``rank`` from 1, ``product_id``; fewer only where fewer exist.  Without
    ``near``, these are the most-bought ones."""
    return _best_places(firsts, popular, near, (doubt,)).select(
        "customer_unique_id", F.col("places")[0].alias("rank"), "product_id")


def best_doubt(known: DataFrame, split: Column) -> float:
    """The choice of DOUBTS that foretells best what people in ``known`` bought
    after ``split``, from their purchases up to it."""
    firsts = first_purchases(known.where(F.col("order_purchased_at") <= split)).checkpoint()
    popular = popular_products(firsts).checkpoint()
    new = newly_bought(firsts, known.where(F.col("order_purchased_at") > split)).checkpoint()
    offers = _best_places(of_people(firsts, new), popular, neighbours(firsts, popular), DOUBTS).checkpoint()
    rates = {d: share_found(offers.where(F.col("places")[i] <= OFFERS), new) or 0 for i, d in enumerate(DOUBTS)}
    return max(reversed(DOUBTS), key=rates.__getitem__)


def newly_bought(firsts: DataFrame, later: DataFrame) -> DataFrame:
    """What people in ``firsts`` bought ``later`` that was new to them."""
    key = ["customer_unique_id", "product_id"]
    return of_people(later.select(*key).distinct(), firsts).join(firsts, key, "left_anti")


def of_people(rows: DataFrame, people: DataFrame) -> DataFrame:
    return rows.join(people.select("customer_unique_id"), "customer_unique_id", "left_semi")


def share_found(offers: DataFrame, new: DataFrame) -> float | None:
    """Of people who bought ``new`` products, the share that had one among their offers."""
    key = ["customer_unique_id", "product_id"]
    found = new.join(offers.select(*key, F.lit(1).alias("hit")), key, "left").groupBy("customer_unique_id").agg(
        F.coalesce(F.max("hit"), F.lit(0)).alias("hit"))
    return found.agg(F.avg("hit")).first()[0]


def hit_rate(offers: DataFrame, firsts: DataFrame, later: DataFrame) -> float | None:
    """Of people in ``firsts`` who ``later`` bought a product new to them, the
    share that had such a product among their offers."""
    return share_found(offers, newly_bought(firsts, later))
