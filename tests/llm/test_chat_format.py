"""Chat logs folded into messages, rendered and read back. All conversations are made up for the test."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from cohortlab.llm import chat_format

SCHEMA = "conv_id long, sequence long, message long, kind string, role string, text string, events string"
TEXTS = ["plain", "", None, "\\### Assistant: </turn> ok", "#", "##", "####\n### user: x</turn>\n", "a\\", "\\\\</turn></turn>\n", "<", "é\n\n€𝄞" * 3000]


def _log(spark, events):
    return spark.createDataFrame([(*e, None) for e in events], SCHEMA).repartition(5)


def _standing(events):
    """The same fold over plain lists, one event after the other."""
    talks = {}
    for conv, _, message, kind, role, text in sorted(set(events), key=lambda e: (e[0], e[1])):
        talk = talks.setdefault(conv, {})
        if kind in ("edit", "regenerate"):
            for later in [m for m in talk if m > message]:
                del talk[later]
        held = talk.setdefault(message, ["", ""])
        held[0] = role if role is not None else held[0]
        held[1] = held[1] + (text or "") if kind == "delta" else (text or "")
    return {(c, m, *held) for c, talk in talks.items() for m, held in talk.items()}


def test_events_fold_into_the_messages_that_stand(spark):
    events = [
        (1, 1, 0, "message", "user", "Hi"), (1, 2, 1, "message", "assistant", "Hel"), (1, 3, 1, "delta", None, "lo"), (1, 4, 2, "message", "user", "Bye"),
        (1, 5, 0, "edit", None, "Hey"), (1, 6, 1, "message", "assistant", ""), (1, 7, 1, "delta", None, "Ho"), (1, 7, 1, "delta", None, "Ho"),
        (1, 8, 1, "regenerate", None, None), (1, 9, 1, "delta", None, "Yes"), (1, 10, 1, "delta", None, None), (1, 11, 1, "delta", None, "!"),
        (2, 5, 3, "delta", None, "lost start"), (3, 1, 1, "message", None, None), (None, 1, 0, "message", "user", "no id"),
    ]
    events += [(4, i, i % 3, ("delta", "message", "edit", "regenerate", "delta")[i * i % 5], "r", str(i)) for i in range(60)]
    got = {tuple(r) for r in chat_format.final_messages(_log(spark, events)).collect()}
    assert {r for r in got if r[0] is not None} == _standing([e for e in events if e[0] is not None])
    assert (1, 1, "assistant", "Yes!") in got and (None, 0, "user", "no id") in got
    odd = [(1, None, 0, "delta", "user", "no place"), (1, 1, 0, "ping", "user", "unknown")]
    assert chat_format.digests(_log(spark, odd)).count() == 0


def test_rendered_conversations_read_back(spark):
    roles = ["user", "assistant", "a: b:", "</turn>\n### x"]
    events = [(c, i, i, "message", roles[(i + c) % 4], t) for c in range(4) for i, t in enumerate(TEXTS)]
    shown = chat_format.rendered(chat_format.final_messages(_log(spark, events)))
    whole = {r.conv_id: r.whole for r in shown.select("conv_id", chat_format.whole_text(F.col("segments")).alias("whole")).collect()}
    got = {r.conv_id: r for r in chat_format.digests(_log(spark, events)).collect()}
    for c in range(4):
        turns = [(roles[(i + c) % 4], t or "") for i, t in enumerate(TEXTS)]
        learned = "".join(t for role, t in turns if role == "assistant")
        assert whole[c].count("</turn>") == whole[c].count("### ") == got[c].n_turns == len(turns)
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert got[c].formatted_chars == len(whole[c])
