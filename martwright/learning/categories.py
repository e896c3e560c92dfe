"""Classify products into categories based on their listing titles."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from martwright.entities import CATEGORIES
from martwright.functions.keys import stable_hash
from martwright.models.star import Star
from martwright.operators.joins import lookup_join
from martwright.storage.scratch import materialize

_TEST_SPLIT_MODULUS = 5
_NUM_HASH_FEATURES = 2**18


def category_suggestion(star: Star) -> DataFrame:
    """Predict a ``suggested_category`` for every product using naive Bayes on its title terms.

    Products with an accepted category are split roughly 80/20 into train and test sets, as recorded in ``split``.
    The rest are unlabeled, and their suggestion is the proposed correction.
    """
    accepted_categories = star[CATEGORIES].select(
        "category", lit(True).alias("accepted")
    )
    split = (
        when(col("accepted").isNull(), "unlabeled")
        .when(stable_hash("sku") % _TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    products = materialize(
        lookup_join(
            star["dim_product"], accepted_categories, "category", "left"
        ).select(
            "sku",
            "category",
            split.alias("split"),
            _extract_terms(col("title")).alias("terms"),
        )
    )
    is_training = col("split") == "train"
    if products.filter(is_training).isEmpty():
        return products.drop("terms").withColumn(
            "suggested_category", lit(None).cast("string")
        )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    features_df = hashing_tf.transform(products)
    train_df = features_df.filter(is_training)
    label_indexer = StringIndexer(
        inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    # Complement naive Bayes (Rennie et al., 2003) avoids bias toward the majority classes.
    model = NaiveBayes(modelType="complement").fit(label_indexer.transform(train_df))
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="suggested_category",
        labels=label_indexer.labels,
    )
    return label_decoder.transform(model.transform(features_df)).select(
        "sku", "category", "split", "suggested_category"
    )


def _extract_terms(title: Column) -> Column:
    words = regexp_extract_all(
        lower(coalesce(title, lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    return array_distinct(words)
