"""Sentiment classification using only the review text."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, avg, col, get, lit, when

from tillhouse.functions.text import normalize_label
from tillhouse.functions.times import start_of_day, time_to_nanos
from tillhouse.models.classification import fit_and_save_pipeline, report_quality
from tillhouse.operators.frames import create_literal_df
from tillhouse.reports.support.reviews import SENTIMENTS
from tillhouse.storage.scratch import materialize


def predict_sentiment(
    raw_reviews: DataFrame, test_start_date: date, model_dir: str
) -> DataFrame:
    """Return the `label`, `split` and `predicted` label of each review with non-null text.

    Trains Naive Bayes in a single pass on labelled reviews before `test_start_date`. Features are
    the unigrams and bigrams ("not bad") of the full text, hashed to keep the model size fixed.
    Class indices follow the order of `SENTIMENTS`.
    """
    spark = raw_reviews.sparkSession
    classes = lit(list(SENTIMENTS))
    normalized_sentiment = normalize_label("sentiment")
    label = when(normalized_sentiment.isin(*SENTIMENTS), normalized_sentiment)
    split = (
        when(label.isNull(), "unlabelled")
        .when(
            col("review_date") >= time_to_nanos(start_of_day(test_start_date)), "test"
        )
        .otherwise("train")
    )
    reviews = raw_reviews.dropna(subset=["review_text"]).select(
        "review_id",
        "review_date",
        "review_text",
        label.alias("label"),
        split.alias("split"),
    )

    train_df = reviews.filter(col("split") == "train").select(
        "review_text", (array_position(classes, col("label")) - 1).alias("class")
    )
    # Add one empty review per class to smooth the priors and retain classes with no examples.
    priors = create_literal_df(
        spark,
        (
            {"review_text": "", "class": class_index}
            for class_index in range(len(SENTIMENTS))
        ),
        "review_text string, class bigint",
    )
    stages = [
        RegexTokenizer(
            inputCol="review_text", outputCol="words", pattern=r"\p{L}+", gaps=False
        ),
        NGram(n=2, inputCol="words", outputCol="word_pairs"),
        SQLTransformer(
            statement="SELECT *, concat(words, word_pairs) AS terms FROM __THIS__"
        ),
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=1 << 16, binary=True
        ),
        NaiveBayes(labelCol="class", smoothing=0.2),
    ]
    model = fit_and_save_pipeline(stages, train_df.unionByName(priors), model_dir)

    predicted_label = get(classes, col("prediction").cast("int")).alias("predicted")
    predictions = materialize(
        model.transform(reviews).select(
            "review_id", "review_date", "label", "split", predicted_label
        )
    )
    is_correct = (col("predicted") == col("label")).cast("int")
    accuracy = (
        predictions.filter(col("split") == "test").agg(avg(is_correct)).first()[0]
    )
    report_quality(spark, model_dir, "accuracy", accuracy)
    return predictions
