"""Scripts rendered from known fields give these fields back."""

from __future__ import annotations

import random

from helpers import CLOSE, OPEN, corpus

from rulebook.operators import extract

KEYS = ["规则代码", "规则名称", "工作状态", "说明", "owner", "目标接口传输时间"]


def rendered(rng: random.Random) -> tuple[str, list[dict]]:
    """A script and the fields of its rules, all made up."""
    text, rules = "-- header\nset x = 1\n", []
    for n in range(1, rng.randint(2, 6)):
        values = {k: rng.choice(["1", f"AM{n:05d}", "a b", "first\nsecond line", "x: y"]) for k in rng.sample(KEYS, rng.randint(1, 5))}
        sql = f"select {n}, '{rng.randrange(99)}'\n  from t{n}"
        form = rng.choice(["{}", "UNION ALL\n{}", "/*\n{}\n*/", "/* UNION ALL {} */"])
        blank = rng.choice(["", "  ", "\t"])
        banner = "\n".join(f"{blank}# {k} : {v}" for k, v in values.items())
        text += f"{blank}{OPEN}\n{banner}\n{blank}{CLOSE}\n{form.format(sql)}\n"
        rules.append({"rule_seq": n, "attrs": list(values.items()), "rule_sql": sql, "status": values.get("工作状态"), "code": values.get("规则代码")})
    return text + ";\ncommit", rules


def test_fields_come_back(spark):
    rng = random.Random(8)
    made = {str(i): rendered(rng) for i in range(120)}
    for row in extract.parse_scripts(corpus(spark, {k: text for k, (text, _) in made.items()})).collect():
        got = [
            {"rule_seq": r.rule_seq, "attrs": [(a.key, a.value) for a in r.attrs], "rule_sql": r.rule_sql, "status": r.status, "code": r.code}
            for r in row.rules
        ]
        assert got == made[row.script_id][1]
        assert row.header == "-- header\nset x = 1\n" and row.tail.strip() == ";\ncommit"
