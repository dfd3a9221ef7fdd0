"""Train a router on logged runs to predict which query tool a question needs.

The router is a naive Bayes classifier over a question's character trigrams, so it handles Chinese
and Japanese without word segmentation. Feature hashing bounds the model size.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.schemas import CHAT_MESSAGES, TOOL_CALLS
from ordermart.sources.inputs import read_input
from ordermart.sources.storage import snapshot_with_counts, new_temp_folder

TRAINING_END = date(2025, 11, 1)
NUM_FEATURES = 2**15


def _with_trigrams(messages: DataFrame) -> DataFrame:
    # Map all digits to 0 so the router learns the format of an ID or month, not its value.
    normalised = """translate(nvl(question, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789',
                                            'abcdefghijklmnopqrstuvwxyz000000000')"""
    return messages.withColumn(
        "triples", F.expr(f"regexp_extract_all({normalised}, '(?s)(?=(...)).')")
    )


def get_first_tools(tool_calls: DataFrame) -> DataFrame:
    """Return the first tool called in each run as `actual_tool`."""
    return tool_calls.groupBy("message_id").agg(
        F.expr("min_by(tool_name, call_no) AS actual_tool")
    )


def train_router(training_data: DataFrame, model_dir: str) -> PipelineModel:
    """Fit a router on `question` and `actual_tool`, and save it to the new directory `model_dir`."""
    stages = [
        StringIndexer(
            inputCol="actual_tool",
            outputCol="label",
            stringOrderType="alphabetAsc",
        ),
        HashingTF(
            inputCol="triples",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.01),
    ]
    router = Pipeline(stages=stages).fit(_with_trigrams(training_data))
    router.save(model_dir)
    return router


def predict_tools(router: PipelineModel, messages: DataFrame) -> DataFrame:
    """Add `predicted_tool` to each question. Load a saved router with `PipelineModel.load`."""
    label_indexer, hashing_tf, classifier = router.stages
    predictions = classifier.transform(hashing_tf.transform(_with_trigrams(messages)))
    tool = F.get(F.lit(label_indexer.labels), F.expr("int(prediction)"))
    return predictions.select(*messages.columns, tool.alias("predicted_tool"))


def route_question_to_tool(
    spark: SparkSession,
    data_dir: str,
    training_end: date = TRAINING_END,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on messages before `training_end` and return predicted and actual tools for the rest."""
    messages = (
        read_input(spark, data_dir, CHAT_MESSAGES)
        .selectExpr(
            "message_id",
            "question",
            f"sent_at >= TIMESTAMP '{training_end}' AS is_later",
        )
        .join(
            get_first_tools(read_input(spark, data_dir, TOOL_CALLS)),
            "message_id",
            "left",
        )
    )
    training_filter = "NOT is_later AND actual_tool IS NOT NULL"
    messages, counts = snapshot_with_counts(messages, examples=training_filter)
    holdout = messages.filter("is_later")
    if counts["examples"]:
        model_dir = model_dir or str(new_temp_folder(spark, "router"))
        router = train_router(messages.filter(training_filter), model_dir)
        predictions = predict_tools(router, holdout)
    else:
        predictions = holdout.withColumn("predicted_tool", F.expr("string(NULL)"))
    return predictions.select("message_id", "predicted_tool", "actual_tool")
