"""Synthetic test rows covering edge cases and intentionally malformed input."""

from datetime import date

from tests.support import make_delivery, make_event, make_user
from tripcast.sources.schemas import LABELLED_USERS_SCHEMA

_NULL_FIELDS = dict.fromkeys(LABELLED_USERS_SCHEMA.names[1:-1])
_UNIFORM_SCORES = [1 / 12] * 12
_EVENT_HEADER = "user_id,action,action_type,action_detail,device_type,secs_elapsed"
_REDELIVERED_CSV = f"{_EVENT_HEADER}\ntwin-a,show,view,listing,iPhone,5\n"

TRAIN_USERS = [
    make_user("blank", **_NULL_FIELDS),
    make_user("", age=14.0, gender="", language="EN", first_browser="chrome"),
    make_user("-unknown-", age=14.5, gender="-unknown-", first_browser="-unknown-"),
    make_user("twin-a", country_destination="US", age=109.0),
    make_user("twin-b", country_destination="FR", age=110.0, gender="MALE"),
    make_user(
        "in-both",
        age=float("nan"),
        gender="nan",
        first_browser="nan",
        affiliate_channel="nan",
    ),
    make_user("é", language="é", country_destination="other", signup_flow=-3),
    make_user("\U0001f30d", language="\U0001f30d", country_destination="DE", age=100.0),
    make_user("\uffee", language="\uffee", affiliate_provider='it\'s, "odd" \\ `text`'),
    make_user(
        "leap",
        timestamp_first_active=20130229101500,
        date_first_booking=date(2013, 1, 1),
    ),
    make_user("short", timestamp_first_active=2014031),
    make_user("negative", timestamp_first_active=-20140303120000),
    make_user(
        "day-only",
        timestamp_first_active=20100101,
        date_account_created=date(2010, 1, 4),
    ),
    make_user("too-late", timestamp_first_active=20150701000000),
    make_user("zero-time"),
    make_user("untimed"),
]

TEST_USERS = [
    make_user("in-both"),
    make_user("new-blank", **_NULL_FIELDS),
    make_user("unseen", gender="unheard of", language="tlh", signup_app="Watch"),
    make_user(' spaced, "quoted" ', first_browser="Opera", affiliate_provider="baidu"),
]

SESSIONS = [
    make_event(None),
    make_event("-unknown-"),
    make_event("untracked"),
    make_event("nobody", action_type="only nobody does this"),
    make_event("", action="", action_type="", action_detail="", device_type=""),
    make_event("in-both", action_type=None, action=None, action_detail="untracked"),
    make_event("in-both", action_type="nan", action="nan"),
    make_event("in-both", 0.5, action_type="VIEW", device_type="-unknown-"),
    make_event("in-both", 1e9, action_type="a.b `c`", device_type=None),
    make_event("in-both", 1e9 + 1, action_type="a.b `c`", device_type="untracked"),
    make_event("unseen", action_detail="long " * 2000),
    make_event("zero-time", 0.0),
    make_event("zero-time", 0.0),
    make_event("zero-time", 0.0, device_type="iPhone"),
    make_event("untimed", None),
]

AGE_GENDER_BUCKETS = [
    {"age_bucket": "30-34", "country_destination": "XX", "gender": "other"},
    {"age_bucket": "old", "country_destination": "US", "gender": "male"}
    | {"population_in_thousands": 0.0},
]

CLASS_SCORES = [
    {"id": id, "model_name": model_name, "label": label, "scores": scores}
    for id, model_name, label, scores in (
        ("all-tied", "no_session", 0, _UNIFORM_SCORES),
        ("all-tied", "session", 11, _UNIFORM_SCORES),
        ("session-only", "session", 3, _UNIFORM_SCORES),
        ("bad-session", "no_session", 12, [0.5, 0.5] + [0.0] * 10),
        ("bad-session", "session", 1, [None] + _UNIFORM_SCORES[1:]),
        ("not-a-number", "no_session", 1, [float("nan")] + _UNIFORM_SCORES[1:]),
        ("too-long", "no_session", 1, [0.0] + _UNIFORM_SCORES),
        ("third-model", "another", 4, _UNIFORM_SCORES),
        (' spaced, "quoted" \\', "no_session", -1, _UNIFORM_SCORES),
        ("two\nlines", "no_session", None, _UNIFORM_SCORES),
        ("007", "no_session", 7, _UNIFORM_SCORES),
        ("null", "no_session", 7, _UNIFORM_SCORES),
        ("", "no_session", 7, _UNIFORM_SCORES),
    )
]

USER_FILES = [
    make_delivery(
        "a.csv",
        "id,age,country_destination\ntwin-a,40,FR\ntwin-a,41,IT\nfresh,1e1,US",
        2,
    ),
    make_delivery(
        "B.csv",
        "country_destination,id\r\nDE,twin-a\r\n\r\nus,twin-b\r\nES,fresh\r\n",
        2,
    ),
    make_delivery(
        "quotes.csv",
        'id,"gender"\n"q1","say ""hi"", \\"\nq2,"open\nq3,mid"dle\n"NA",x\n',
    ),
    make_delivery(
        "types.csv",
        "id,signup_flow,date_account_created,extra\n"
        "t1,+3,2014-02-28,x\nt2,3.0,,\nt3,99999999999,,\nt4,,2014-02-30,\nt5,,2014-2-3,\nt6, 3,,\n",
    ),
    make_delivery("no-id.csv", "age\n30\n"),
    make_delivery("header.csv", "id,age\n"),
    make_delivery("header again.csv", "id,age\n"),
]

SESSION_FILES = [
    make_delivery("first.csv", _REDELIVERED_CSV, 3),
    make_delivery("also first.csv", _REDELIVERED_CSV, 3),
    make_delivery("again.csv", _REDELIVERED_CSV, 9),
    make_delivery(
        "narrow.csv",
        'secs_elapsed,user_id\n.5,q1\n"1,5",q1\nInfinity,q1\n7\n,\n3d,q1\n',
    ),
    make_delivery(
        "long.csv",
        f'{_EVENT_HEADER}\nzero-time,new,view,"{"x, " * 5000}",Mac Desktop,2',
    ),
    make_delivery(
        "new cell.csv", f"{_EVENT_HEADER}\nt1,show,never seen,listing,Tablet,2"
    ),
    make_delivery("null.csv", None),
]

TABLES = {
    "train_users": TRAIN_USERS,
    "test_users": TEST_USERS,
    "sessions": SESSIONS,
    "age_gender_bkts": AGE_GENDER_BUCKETS,
    "class_scores": CLASS_SCORES,
    "user_files": USER_FILES,
    "session_files": SESSION_FILES,
}
