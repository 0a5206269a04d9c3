"""Entry point for ``python -m offblock.llm`` and for spark-submit."""

import sys

from offblock.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
