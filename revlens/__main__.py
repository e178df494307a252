"""``python -m revlens JOB --input ... --output ...``: see :mod:`revlens.cli`."""

import sys

from revlens.cli import main

sys.exit(main())
