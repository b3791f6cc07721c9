# The messages are made up for the tests.
from tessera.llm.quotes import linked_conversations, quote_levels

SCHEMA = "message_id long, text string, depth string, parent int"


def test_levels_passages_and_attributions():
    text = "Yes.\n\nOn Monday Ann wrote:\n> Shall we\n> go?\n>\n>> Where\n> > to?\nFine\n"
    assert quote_levels(text) == [(0, "Yes."), (1, "Shall we\ngo?"), (2, "Where\nto?"), (0, "Fine")]


def test_replies_follow_what_they_answer(spark):
    rows = [(1, "Shall we meet\non Friday?", "", 0), (2, "Who brings the maps?", "", 0),
            (5, "Friday is fine.\n\nAnn wrote:\n> Shall we meet on\n> friday?", "", 0),
            (7, "Good!\n\n> Friday is fine.\n>> Shall we meet on Friday?", "", 0),
            (8, "I do.\n> Who brings the maps?", "", 0), (9, "So late?\n\n> Friday is fine.", "", 0), (11, "ok\n> never written", "", 0),
            (12, "Good!\n> Good!", "", 0), (13, None, None, None), (14, "", "", 0), (None, "x\n> Good!", "", 0), (2, "Who brings the maps?", "", 0),
            (20, "> only a quotation\n", "", 0), (21, "w " * 50_000, "", 0)]
    got = linked_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    places = {r.message_id: (r.conversation_id, r.depth, r.parent_id) for r in got}
    assert len(got) == len(rows)
    assert places == {1: (1, 0, None), 5: (1, 1, 1), 7: (1, 2, 5), 9: (1, 2, 5), 12: (1, 3, 7), 2: (2, 0, None), 8: (2, 1, 2), 11: (11, 0, None),
                      13: (13, 0, None), 14: (14, 0, None), None: (None, 0, None), 20: (20, 0, None), 21: (21, 0, None)}
    assert next(r.text for r in got if r.message_id == 7) == "Good!"
    order = [r.message_id for r in got if r.conversation_id == 1]
    assert order == [1, 5, 7, 9, 12]


def test_long_conversation_and_no_messages(spark):
    rows = [(i, f"answer {i}" + (f"\n> answer {i - 1}" if i else ""), "", 0) for i in range(70)]
    got = linked_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.conversation_id, r.depth) for r in got] == [(0, i) for i in range(70)]
    assert linked_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
