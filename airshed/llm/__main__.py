"""Entry point for ``python -m airshed.llm`` and ``spark-submit``."""

from airshed.llm.commands import main

if __name__ == "__main__":
    main()
