"""Topics of the stored posts, learned from the words that posts use together."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources.tables import CURRENT, read_posts

TOPICS = 10
#: The most frequent words are learned from; the model holds one number per word and topic.
VOCABULARY = 1 << 17
#: How much a typical word counts for its frequency in the topic; the rest is for being rare elsewhere.
FREQUENCY_WEIGHT = 0.6


def topic_words(posts: DataFrame) -> DataFrame:
    """``_id`` and ``words``: lower-case words of three letters or more, without links, mentions, tags and stop words."""
    plain = F.regexp_replace(F.coalesce(F.lower("text"), F.lit("")), r"\S*://\S*|[@#]\S+", " ")
    words = F.regexp_extract_all(plain, F.lit(r"(\p{L}[\p{L}']+\p{L})"), 1)
    remover = StopWordsRemover(inputCol="all_words", outputCol="words", locale="en_US")
    return remover.transform(posts.select("_id", words.alias("all_words"))).drop("all_words")


@dataclass
class TopicModel:
    """A fitted topic model with the words it counts."""

    counts: CountVectorizerModel
    topics: LDAModel

    def typical_words(self, n: int = 8) -> list[list[str]]:
        """The n words that tell each topic from the others best, most typical first."""
        weight = self.topics.topicsMatrix().toArray()
        in_topic = weight / weight.sum(axis=0)
        overall = weight.sum(axis=1, keepdims=True) / weight.sum()
        typical = np.log(in_topic) - (1 - FREQUENCY_WEIGHT) * np.log(overall)
        return [[self.counts.vocabulary[i] for i in column] for column in np.argsort(-typical, axis=0)[:n].T]

    def assign(self, posts: DataFrame) -> DataFrame:
        """Each post's topic, the topic's share in it, and the topic's typical words.

        A post without a known word has no topic: the three are null.
        """
        shares = vector_to_array(F.col("shares"))
        found = self.topics.transform(self.counts.transform(topic_words(posts))).select("_id", shares.alias("shares"))
        share = F.array_max("shares")
        topic = F.when(share > 0, F.array_position("shares", share).cast("int"))
        names = F.array(*(F.array(*map(F.lit, words)) for words in self.typical_words()))
        return found.select("_id", topic.alias("topic"), F.when(share > 0, share).alias("share"),
                            F.get(names, topic - 1).alias("topic_words"))


def fit_topics(posts: DataFrame, k: int = TOPICS, passes: int = 5, seed: int = 11) -> TopicModel | None:
    """Learn k topics; None if no word is used in two posts.

    Words in more than half of the posts say nothing about a topic and are
    left out. Each step learns from a tenth of the posts, drawn anew.
    """
    words = topic_words(posts).checkpoint()
    if words.select(F.explode("words").alias("word"), "_id").groupBy("word").count().where("count > 1").isEmpty():
        return None
    counts = CountVectorizer(inputCol="words", outputCol="features", vocabSize=VOCABULARY, minDF=2, maxDF=0.5).fit(words)
    lda = LDA(k=k, optimizer="online", subsamplingRate=0.1, maxIter=10 * passes, learningOffset=10.0, seed=seed,
              topicDistributionCol="shares")
    return TopicModel(counts, lda.fit(counts.transform(words)))


def discover_topics(spark: SparkSession, data_dir: str, k: int = TOPICS) -> DataFrame:
    """The topic of every post of the current collection, named by typical words: topics are numbered from 1."""
    posts = read_posts(spark, data_dir, CURRENT).select("_id", "text")
    model = fit_topics(posts, k)
    if model is None:
        nothing = "cast(null as int) topic", "cast(null as double) share", "cast(null as array<string>) topic_words"
        return posts.selectExpr("_id", *nothing)
    return model.assign(posts)
