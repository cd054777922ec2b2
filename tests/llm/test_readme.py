import re
from pathlib import Path

from instep import llm
from tests.helpers import assert_rows_equal


def test_readme_example_runs(spark):
    readme = Path(llm.__file__).with_name("README.md").read_text()
    namespace = {}
    exec("\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)), namespace)
    assert_rows_equal(namespace["mixed"].select("doc_id"), [(1,), (2,), (2,)])
    assert_rows_equal(
        namespace["encoded"].where("NOT contains(text, 'Holbrook')").select("shard"),
        [(0,), (1,)],
    )
    assert_rows_equal(
        namespace["losses"].select("limit", "docs_cut"), [(4, 2), (2048, 0)]
    )
