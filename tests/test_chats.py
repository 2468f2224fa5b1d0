from hireloom.operators import chats as ops
from hireloom.plans import chats
from hireloom.sources.tables import CHAT_MESSAGES
from tests.support import make_df, turn, values

# All chat turns in this file are synthetic.


def test_visible_path_follows_active_pointers_within_thread(spark):
    messages = make_df(
        spark,
        CHAT_MESSAGES,
        [
            turn("root", None, 0, is_active_root=True, active_child_id="first"),
            turn("newer root", None, 1),
            turn("first", "root", 2, "assistant", active_child_id="gone"),
            turn("retry", "root", 3, "assistant"),
            turn("older", "first", 4),
            turn("newest", "first", 5),
            turn("foreign", "newest", 6, thread_id="other"),
        ],
    )
    path = ops.get_visible_path(messages)
    assert values(path, "step id") == [
        (1, "foreign"),
        (1, "root"),
        (2, "first"),
        (3, "newest"),
    ]
    assert values(
        ops.with_context_flag(path, size=2).filter("NOT in_context"), "id"
    ) == ["root"]
    assert values(
        ops.find_forks(messages, path), "message_id sibling_ids active_index"
    ) == [
        ("first", ["first", "retry"], 0),
        ("newest", ["older", "newest"], 0),
        ("root", ["root", "newer root"], 0),
    ]


def test_upgrading_linear_conversations_to_trees_is_idempotent(store_of):
    store = store_of(
        chat_messages=[
            turn("a", None, 0, content="kept"),
            turn("b", None, 1),
            turn("c", None, 1),
            turn("d", None, 2),
            turn("e", None, 3, replaces_message_id="a"),
        ]
    )
    for _ in range(2):
        chats.upgrade_conversations(store)
    assert values(
        store.read(CHAT_MESSAGES), "id parent_message_id active_child_id content"
    ) == [
        ("a", None, "c", "kept"),
        ("b", "a", None, ""),
        ("c", "a", "d", ""),
        ("d", "c", None, ""),
        ("e", None, None, ""),
    ]


def test_repair_keeps_only_latest_model_run_running(store_of):
    runs = [
        ("a", "running", None, None),
        ("b", "running", 5, "TIMEOUT"),
        ("c", "running", 5, None),
        ("d", "completed", 9, None),
    ]
    store = store_of(
        chat_messages=[
            turn(
                id,
                None,
                0,
                run_status=status,
                run_started_at=started_at,
                run_error_code=error_code,
            )
            for id, status, started_at, error_code in runs
        ]
    )
    chats.repair_model_runs(store)
    assert values(store.read(CHAT_MESSAGES), "id run_status run_error_code") == [
        ("a", "failed", "CONFLICT"),
        ("b", "failed", "TIMEOUT"),
        ("c", "running", None),
        ("d", "completed", None),
    ]
    assert values(chats.repair_model_runs(store), "id repaired") == [("c", False)]
