"""The literals of the annotated script format.

A script is a header, then rules, then a tail. Each rule is a banner of
``# key: value`` lines between an opening and a closing marker line, followed
by a SQL fragment. The values below are the format's fixed vocabulary; every
job reads them from one frozen :class:`ScriptFormat` so a corpus that uses
other markers or keys can be processed by passing another instance.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ScriptFormat:
    # Marker that opens a rule banner: "/*" then 100 "=" (more "=" still match).
    open_marker: str = "/*" + "=" * 100
    # Marker that closes a rule banner: exactly 100 "=" then "*/".
    close_marker: str = "=" * 100 + "*/"
    # Banner key holding the rule code, e.g. AM00001.
    code_key: str = "规则代码"
    # printf pattern of the expected code of the n-th rule, counting from 1.
    code_format: str = "AM%05d"
    # Banner key holding the working status; exactly "1" means active.
    status_key: str = "工作状态"
    active_status: str = "1"
    inactive_status: str = "0"
    # Banner key holding the delivery deadline, and its standard value
    # ("before 24:00 on day T+1").
    deadline_key: str = "目标接口传输时间"
    standard_deadline: str = "T+1日24:00前"
    # Date parameter used by rules with the standard deadline, and the one
    # rules with any other deadline must use instead.
    t1_param: str = "v_pi_end_date_t1"
    t2_param: str = "v_pi_end_date_t2"
    # Reserved attribute key that carries the rule's standalone SQL.
    sql_key: str = "sql"
    # Indent put in front of every trimmed banner, body and tail.
    indent: str = "    "
    # Leading keyword stripped from a rule's standalone SQL.
    union_keyword: str = "UNION ALL"
    # Other banner keys some reports group by.
    department_key: str = "责任部门"
    owner_key: str = "owner"
    check_type_key: str = "检核类型"
    note_key: str = "说明"
    name_key: str = "规则名称"


DEFAULT_FORMAT = ScriptFormat()

# Keys of the wide catalog, in the column order the spreadsheet showed, with
# the plain column names used for them.
STANDARD_CATALOG_COLUMNS = (
    ("规则代码", "code"),
    ("说明", "note"),
    ("工作状态", "status"),
    ("目标接口传输时间", "deadline"),
    ("sql", "sql"),
)
