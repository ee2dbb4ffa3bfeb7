import re
from pathlib import Path

import skystrata

PACKAGE_DIR = Path(skystrata.__file__).parent
LAYERS = "functions runtime operators tables sources reports monitoring streaming models plans cli".split()
# The lakehouse must work without these packages.
OPTIONAL_PACKAGES = {"llm"}


def test_packages_do_not_import_higher_layers_or_optional_packages():
    assert {
        path.parent.name for path in PACKAGE_DIR.glob("*/__init__.py")
    } - OPTIONAL_PACKAGES == set(LAYERS)
    for index, layer in enumerate(LAYERS):
        for module in (PACKAGE_DIR / layer).glob("*.py"):
            imported = set(
                re.findall(r"^from skystrata\.(\w+)", module.read_text(), re.MULTILINE)
            )
            assert imported.isdisjoint(
                {*LAYERS[index + 1 :], *OPTIONAL_PACKAGES}
            ), module
