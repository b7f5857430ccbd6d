"""Tests for the stemmer against examples from Porter's paper and a SQL reference implementation."""

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reviewflow.functions.porter import stem_tokens, stem_word
from reviewflow.plans.shared_sql import stems

# Examples from the paper, with the expected stem after all five steps.
EXAMPLES = """
    caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre
    plastered:plaster bled:bled motoring:motor sing:sing conflated:conflat troubled:troubl
    sized:size hopping:hop tanned:tan falling:fall hissing:hiss fizzed:fizz failing:fail
    filing:file happy:happi sky:sky relational:relat conditional:condit rational:ration
    valenci:valenc digitizer:digit conformabli:conform radicalli:radic differentli:differ
    vileli:vile analogousli:analog vietnamization:vietnam predication:predic operator:oper
    feudalism:feudal decisiveness:decis hopefulness:hope callousness:callous formaliti:formal
    sensitiviti:sensit sensibiliti:sensibl triplicate:triplic formative:form formalize:formal
    electriciti:electr electrical:electr goodness:good revival:reviv allowance:allow
    inference:infer airliner:airlin gyroscopic:gyroscop adjustable:adjust defensible:defens
    irritant:irrit replacement:replac adjustment:adjust dependent:depend adoption:adopt
    homologou:homolog communism:commun activate:activ angulariti:angular effective:effect
    bowdlerize:bowdler probate:probat rate:rate cease:ceas controll:control roll:roll
    generalizations:gener oscillators:oscil
"""
# Words on which later variants of the algorithm differ from the published one.
PUBLISHED_ONLY = (
    "dying:dy skies:ski possibly:possibli analogy:analogi enjoy:enjoi spy:spy"
)

WORD_FRAGMENTS = """a e i o y b l s t z w x at bl iz ed eed ing ies sses ational tional enci izer abli alli
    entli eli ousli ization ator alism iveness fulness biliti icate ative alize iciti ical ful ness
    al ance er ic able ant ement ment ent ion ou ism ate iti ous ive ize""".split()


@pytest.mark.parametrize(
    "pairs", [EXAMPLES, PUBLISHED_ONLY], ids=["paper", "published_only"]
)
def test_known_stems(pairs):
    expected = dict(pair.split(":") for pair in pairs.split())
    assert {word: stem_word(word) for word in expected} == expected


@pytest.mark.parametrize(
    "token", ["", "s", "as", "is", "100s", "mp3s", "_cats", "cafés"]
)
def test_short_and_mixed_character_tokens_are_unchanged(token):
    assert stem_word(token) == token


@settings(max_examples=15, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_stem_word_matches_sql_reference(rng):
    words = {
        "".join(rng.choices(WORD_FRAGMENTS, k=rng.randint(1, 5))) for _ in range(2000)
    }
    with duckdb.connect() as connection:
        connection.register("made_up", pa.table({"word": sorted(words)}))
        sql = f"WITH {stems('made_up')} SELECT word, stem FROM stems"
        expected = connection.sql(sql).fetchall()
    assert {word: stem_word(word) for word in words} == dict(expected)


def test_stem_tokens_preserves_order_and_duplicates(spark):
    arrays = [["cats", "hoping", "cats"], [], None, [None, "ponies"]]
    df = spark.createDataFrame(
        list(enumerate(arrays)), "id int, tokens array<string>"
    ).coalesce(1)
    stemmed = df.select("id", stem_tokens(col("tokens"))).collect()
    assert [row[1] for row in sorted(stemmed)] == [
        ["cat", "hope", "cat"],
        [],
        [],
        [None, "poni"],
    ]
