"""Every library module imports without a Spark session, on its own."""

from __future__ import annotations

import os
import pkgutil
import subprocess
import sys

import rowgate


def test_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(rowgate.__path__, "rowgate.")]
    code = "import importlib\n" + "\n".join(f"importlib.import_module({n!r})" for n in names) + "\nprint('ok')"
    root = os.path.dirname(os.path.dirname(os.path.abspath(rowgate.__file__)))
    out = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr
    assert out.stdout.strip().endswith("ok")
    assert len(names) > 30
