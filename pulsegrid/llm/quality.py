"""A quality classifier built from a few interpretable rules over text statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, transform, when

from pulsegrid.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from pulsegrid.llm.sampling import sample_documents, join_texts
from pulsegrid.llm.text_statistics import STATISTICS, text_statistics

QUALITY_THRESHOLD = 0.7


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> RuleEnsemble:
    """Fit a model of the `quality` label on a random sample of up to `max_examples` documents.

    Only the documents' `doc_id` and `text` are read. Labels other than 0 and 1, and those with no
    matching document, are skipped. A duplicate id counts as one example, with its lowest label.
    """
    valid_labels = labels.filter("quality IN (0, 1)").join(
        documents.select("doc_id"), "doc_id", "semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("label"))
    examples = join_texts(
        sample_documents(valid_labels, max_examples, "quality", seed), documents
    )
    features = examples.select(
        "doc_id", "label", text_statistics(col("text")).alias("values")
    )
    features = features.groupBy("doc_id", "label").agg(F.min("values").alias("values"))
    table = features.select("doc_id", "label", "values.*").toArrow().sort_by("doc_id")
    statistics = {name: table[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(statistics, table["label"].to_numpy(), seed=seed)


def quality_score(model: RuleEnsemble, text: Column) -> Column:
    """Return the probability that the full text is high quality; 0 if null or without words."""

    def score(statistics: Column) -> Column:
        return when(statistics["n_words"] > 0, model.probability(statistics)).otherwise(
            0.0
        )

    # Binding the statistics to a variable keeps Catalyst from inlining them into every condition.
    return transform(array(text_statistics(text)), score)[0]
