"""Language and sentiment classifiers trained on hand-labelled reviews.

The train/test split is chronological because the models will be applied to future reviews.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from stayledger.functions.labels import NEGATIVE, NEUTRAL, POSITIVE, UNKNOWN
from stayledger.models import naive_bayes
from stayledger.plans import tables
from stayledger.plans.silver import REVIEW_TEXT
from stayledger.sources.scratch import materialize
from stayledger.sources.store import Store, read_table, replace_table

TEST_PERIOD_START = dt.date(2025, 1, 1)


@dataclass(frozen=True)
class ReviewClassifier:
    """A classifier trained on the hand-label column `source`, with its model stored in `table`."""

    table: str
    source: str
    hand_column: str
    predicted_column: str
    default: str
    phrases: bool = False
    valid_labels: tuple[str, ...] = ()

    def learn(
        self,
        reviews: DataFrame,
        hand_labels: DataFrame,
        store: Store,
        test_from: dt.date = TEST_PERIOD_START,
        labelled: DataFrame | None = None,
    ) -> DataFrame:
        """Train and store the model; return each review's data split, hand label and prediction.

        Pass the labelled subset of `reviews` as `labelled` if it is cheaper to compute on its own.
        """
        label_col = col(self.hand_column)
        labels = hand_labels.select(
            "review_id", col(self.source).alias(self.hand_column)
        )
        if self.valid_labels:
            labels = labels.filter(label_col.isin(*self.valid_labels))
        data_role = when(label_col.isNull(), "unlabelled").when(
            col("review_date") < test_from, "train"
        )
        examples = reviews.join(labels, "review_id", "left").select(
            "review_id",
            data_role.otherwise("test").alias("data_role"),
            label_col,
            REVIEW_TEXT,
        )
        train_reviews = (labelled or reviews).filter(col("review_date") < test_from)
        training = materialize(
            train_reviews.join(labels.dropna(), "review_id").select(
                label_col, REVIEW_TEXT
            )
        )
        model = naive_bayes.train(training, REVIEW_TEXT, self.hand_column, self.phrases)
        return self._predict(examples, replace_table(model, store, self.table))

    def apply(self, reviews: DataFrame, store: Store) -> DataFrame:
        """Predict a label for each cleaned review using the stored model."""
        texts = reviews.select("review_id", REVIEW_TEXT)
        return self._predict(texts, read_table(store, self.table))

    def _predict(self, texts: DataFrame, model: DataFrame) -> DataFrame:
        return naive_bayes.predict(
            texts, REVIEW_TEXT, model, self.predicted_column, self.default
        )


LANGUAGE = ReviewClassifier(
    table=tables.LANGUAGE_MODEL,
    source="lang",
    hand_column="hand_lang",
    predicted_column="predicted_lang",
    default=UNKNOWN,
)

# Bigrams let the model distinguish "clean" from "not clean".
SENTIMENT = ReviewClassifier(
    table=tables.SENTIMENT_MODEL,
    source="sentiment",
    hand_column="hand_label",
    predicted_column="predicted_label",
    default=NEUTRAL,
    phrases=True,
    valid_labels=(POSITIVE, NEGATIVE, NEUTRAL),
)
