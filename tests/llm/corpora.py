"""Small test corpora. All text, including the malformed text, is synthetic."""

import random

import pyarrow as pa

SYLLABLES = {
    "ka": "ka ki ku ta ti mu na ne ro".split(),
    "zö": "zö sch ürg pf eng ach ölz".split(),
    "ди": "да ди но ро ст ва ле ям".split(),
}

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "count size first source digest bucket class_id shard slot score token row row_key value range "
    "rank payload n_tokens token_ids lang_pred removed_words copied"
).split()


def words(seed, num_words, lang="ka"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed, num_words, lang="ka"):
    return " ".join(words(seed, num_words, lang))


def create_df(spark, rows, schema="doc_id long, text string"):
    column_names = [column.split()[0] for column in schema.split(", ")]
    if not rows:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=column_names), schema)


def create_documents_df(spark, texts):
    return create_df(spark, list(enumerate(texts)))


def add_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS), "0 AS `odd.name`"
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "12 + 34 ?"),
    (5, generate_text("repeated", 80)),
    (5, generate_text("repeated", 80)),
    (6, generate_text("repeated", 80)),
    (7, generate_text("long", 30_000)),
    (8, "x" * 100_000),
    (9, "İß ẞ 𝒳 漢字　é 🙂\x00 it's <|endoftext|>  \r\n"),
    (None, generate_text("no id", 80)),
    (-(2**63), generate_text("least id", 9)),
]


def create_edge_case_documents_df(spark):
    return add_conflicting_columns(create_df(spark, EDGE_CASE_ROWS))
