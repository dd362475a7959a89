"""A small synthetic URL training set for users without labelled data. All URLs use reserved example domains."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Keywords that identify sites to exclude from a training corpus, by category.
BLOCKED_WORDS = {
    "gambling": "casino poker bets betting slots jackpot roulette gambling bookmaker wager",
    "adult": "adult porn xxx escort nsfw camgirls erotic hookup",
    "drugs": "pills viagra cialis steroids noprescription painkillers",
    "tracking": "ads adserver adclick tracker track banners popunder affiliate",
    "spam": "spam linkfarm backlinks clickbait giveaway payday replica getrich",
    "piracy": "warez keygen cracked torrent phishing malware",
}
ALLOWED_WORDS = """
    news science library university museum recipes garden travel weather history health docs wiki forum journal city
    school music books research software photos sports film maps math poetry language nature energy law art council
    archive theatre engineering education medicine finance community birds coffee downloads threads better station
    national foundation information collection association question edition translation reading learning cooking
    building northern southern together mother brother thinking truth earth month table possible english fashion
    student internet interest reference standard handbook children environment report county sound study
""".split()
# Words used in both blocked and allowed URLs, so that the model does not treat them as predictive.
NEUTRAL_WORDS = "best top online daily my the world hub zone club free new live home net info plus go".split()
PATH_TEMPLATES = "/ /en/{n} /de/{n}/ /fr/{n}.html /es/{n} /index.html /page/{n} /{word} /{word}/{n} /blog/{n}/{word}".split()


def generate_starter_urls(
    spark: SparkSession, n_blocked: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate (``url``, ``blocked``) rows. Most are allowed, including random names, so unknown sites default to allowed."""
    rng = random.Random(seed)

    def make_word() -> str:
        return "".join(
            rng.choice("bcdfghlmnprstvw") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    def make_url(keyword: str) -> str:
        filler = rng.choice([*NEUTRAL_WORDS, make_word(), make_word(), make_word()])
        site_name = rng.choice(
            [
                keyword,
                f"{keyword}-{filler}",
                f"{filler}-{keyword}",
                keyword + filler,
                filler + keyword,
            ]
        )
        path = rng.choice(PATH_TEMPLATES).format(
            n=rng.randrange(10_000), word=rng.choice([keyword, filler])
        )
        if rng.random() < 0.15:
            site_name, path = make_word(), f"/{keyword}{path}"
        subdomain = rng.choice(["", "www.", "m.", "blog.", "shop."])
        tld = rng.choice(["com", "org", "net"])
        return f"https://{subdomain}{site_name}.example.{tld}{path}"

    blocked_keywords = " ".join(BLOCKED_WORDS.values()).split()
    urls_by_label = {
        True: [
            make_url(blocked_keywords[i % len(blocked_keywords)])
            for i in range(n_blocked)
        ],
        False: [
            make_url(
                rng.choice(ALLOWED_WORDS + NEUTRAL_WORDS) if i % 3 else make_word()
            )
            for i in range(3 * n_blocked)
        ],
    }
    blocked_df, allowed_df = (
        spark.range(1, numPartitions=1).select(
            F.explode(F.split(F.lit(" ".join(urls)), " ")), F.lit(label)
        )
        for label, urls in urls_by_label.items()
    )
    return blocked_df.union(allowed_df).toDF("url", "blocked")
