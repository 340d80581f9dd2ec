"""Entry point for ``python -m ebbline`` and for ``spark-submit``."""

import sys

from ebbline.cli import main

if __name__ == "__main__":
    sys.exit(main())
