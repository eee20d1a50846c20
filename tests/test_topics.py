"""Topics planted in made-up posts are found again."""

import random
from collections import Counter

from postlens.plans import topics

PLANTED = [["goal", "match", "striker", "league", "referee", "penalty", "coach", "stadium", "keeper", "season"],
           ["flour", "oven", "recipe", "butter", "dough", "yeast", "bake", "sugar", "whisk", "pastry"],
           ["orbit", "rocket", "launch", "lunar", "probe", "telescope", "comet", "planet", "capsule", "booster"]]
FILLER = ["today", "really", "people", "thing", "great", "maybe", "little", "always"]


def test_planted_topics_are_found(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.sample(PLANTED[i % 3], 5) + rng.sample(FILLER, 2)).upper() + " @goal #oven https://orbit.example/x")
            for i in range(600)]
    posts = spark.createDataFrame([*rows, (600, None), (601, "the @goal")], "_id long, text string")
    model = topics.fit_topics(posts, k=3)
    found = {r._id: r for r in model.assign(posts).collect()}
    pairs = Counter((i % 3, found[i].topic) for i in range(600))
    best = dict(pair for pair, _ in pairs.most_common(3))
    assert sorted(best) == [0, 1, 2] and sorted(best.values()) == [1, 2, 3]
    assert sum(pairs[pair] for pair in best.items()) > 570
    for planted, topic in best.items():
        assert set(model.typical_words()[topic - 1]) <= set(PLANTED[planted])
    assert found[600].topic is found[601].topic is found[601].topic_words is None


def test_posts_without_shared_words(spark):
    assert topics.fit_topics(spark.createDataFrame([(1, "alone"), (2, None)], "_id long, text string")) is None
