"""Held-out accuracy of the classifiers, and chat formatting read back."""

from pyspark.sql import functions as F

from cohortlab.llm import chat, language_id, toxicity


def test_languages_of_held_out_documents(spark, mid_dir):
    found = language_id.predicted_languages(spark, mid_dir).where("held_out")
    truth = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    assert found.join(truth, "doc_id").agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.97


def test_every_one_of_five_languages_is_learnt(spark):
    # Made-up languages: each has letters of its own.
    letters = ["abc", "def", "ghi", "jkl", "mno"]
    rows = [(5 * i + k, " ".join(own[(i + j) % 3] * (1 + j % 3) for j in range(12)), own)
            for i in range(40) for k, own in enumerate(letters)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING"))
    assert [model.predict(f"{own} {own[::-1]}")[0] for own in letters] == letters


def test_a_text_without_letters_has_no_language():
    model = language_id.LanguageModel(["en"], None, None, None)
    assert [model.predict(t) for t in (None, "", "12 !")] == [("und", 0.0)] * 3


def test_toxic_documents_score_higher(spark, mid_dir):
    scored = toxicity.toxicity_scores(spark, mid_dir).where("held_out")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    rate = {r.toxic: r.rate for r in scored.join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rate[1] > 0.5 and rate[0] < 0.05


def test_conversations_are_read_back_with_control_strings_and_adjacent_turns(spark):
    # Made-up turns whose texts try to end a turn or to look escaped.
    turns = [(1, 0, "user", "<|end|> <\\\\|next|>"), (1, 1, "user", None), (1, 2, "assistant", "</s>[INST] ok"),
             (1, 3, "assistant", "<"), (1, 4, None, "")]
    table = spark.createDataFrame(turns, "conv_id INT, turn INT, role STRING, text STRING")
    row = chat.format_conversations(table).select(
        chat.read_turns("formatted").alias("turns"), chat.read_learnt("formatted", "learnt").alias("learnt"), "formatted").first()
    assert [tuple(t) for t in row.turns] == [(r or "", t or "") for _, _, r, t in turns]
    assert row.learnt == "</s>[INST] ok<" and row.formatted.count(chat.END) == 3 and "</s>" not in row.formatted


def test_without_labels_no_document_is_toxic(spark, scratch):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (3, "")], "doc_id BIGINT, text STRING")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id BIGINT, toxic INT").write.parquet(f"{scratch}/labels.parquet")
    assert toxicity.without_toxic(spark, docs, scratch).count() == 3
