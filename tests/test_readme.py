import re
from pathlib import Path

from tests.helpers import assert_rows_equal


def test_readme_examples_run(spark):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    namespace = {}
    exec("\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)), namespace)
    orders = namespace["warehouse"].rows(namespace["orders"])
    assert_rows_equal(
        orders.selectExpr("id", "status", "string(total)", "note"),
        [(7, "shipped", "19.90", None)],
    )
