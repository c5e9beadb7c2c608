"""Sentence splitting, gating, phrase matching and noise rules on made-up text."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobsight.operators import skills


def docs_of(spark, *texts):
    """Documents from posting texts made up for the tests."""
    return skills.documents(spark.createDataFrame([(t,) for t in texts], "job_description string"))


def test_sentences_and_tokens(spark):
    docs = docs_of(spark, "We use C++ and C#.  Node.js (required)!\nNext line?no split here")
    rows = skills.split_sentences(docs).orderBy("sent_pos").collect()
    assert [r["sentence"] for r in rows] == ["We use C++ and C#.", "Node.js (required)!",
                                             "Next line?no split here"]
    assert rows[0]["tokens"] == ["we", "use", "c++", "and", "c#"]
    assert rows[1]["tokens"] == ["node.js", "required"]
    assert [r["sent_pos"] for r in rows] == [1, 2, 3]


def lexicon(spark):
    # Made-up two-dimensional vectors: "expert" points the same way as "skills".
    rows = [("skills", [1.0, 0.0], "NOUN", "NN"), ("expert", [0.9, 0.1], "NOUN", "NN"),
            ("banana", [0.0, 1.0], "NOUN", "NN"), ("build", None, "VERB", "VB"),
            ("ghost", None, None, None)]
    return spark.createDataFrame(rows, "token string, vector array<float>, pos string, tag string")


def dictionary(spark):
    rows = [("KS1", "Python", "Hard Skill", "python"), ("KS2", "Data Pipelines ", "Hard Skill",
            "data pipelines"), ("KS3", "R", "Hard Skill", "r"), ("KS4", "Workflows",
            "Hard Skill", "workflows"), ("KS5", "Teamwork", "Soft Skill", "teamwork"),
            ("KS6", "Go", "Hard Skill", "go"), ("KS6", "Go", "Hard Skill", "go"),
            ("KS7", "Ledger", "Certification", "ledger")]
    return spark.createDataFrame(rows, "skill_id string, skill_name string, skill_type string, "
                                       "phrase string")


def test_gate_and_match(spark):
    text = ("An expert in python and data pipelines.\nBuild workflows with r and go. "
            "Bananas with teamwork.\nWe like python, ledger and teamwork with rstudio.")
    docs = docs_of(spark, text)
    flagged = skills.gate_flags(skills.split_sentences(docs), lexicon(spark))
    gates = {r["sent_pos"]: (r["trigger"], r["task"]) for r in flagged.collect()}
    assert gates == {1: (True, False), 2: (False, True), 3: (False, False), 4: (False, False)}
    full = {r["skill_id"] for r in skills.match_skills_full(flagged, dictionary(spark)).collect()}
    assert full == {"KS1", "KS2", "KS3", "KS4", "KS6"}
    kept = skills.filter_noise_skills(skills.match_skills_full(flagged, dictionary(spark)),
                                      docs, dictionary(spark))
    names = {r["skill_name"] for r in kept.collect()}
    # "r" survives through "rstudio"; "workflows" is blacklisted; "go" is too short.
    assert names == {"Python", "Data Pipelines ", "R"}
    lists = skills.skill_lists(docs.select("doc"), kept).first()
    assert lists["hard_skills"] == "Data Pipelines , Python, R"
    assert lists["soft_skills"] == ""


def test_noise_rules(spark):
    df = spark.createDataFrame(
        [("C", "embedded c work"), ("c", "no context"), ("C#", "c#"), ("Inquiry", ""),
         ("SQL", ""), (" R ", "computer programming")], "name string, d string")
    kept = [r["name"] for r in df.where(skills.keep_skill(F.col("name"), F.col("d"))).collect()]
    assert kept == ["C", "SQL", " R "]
