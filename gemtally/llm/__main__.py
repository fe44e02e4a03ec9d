"""Entry point of ``python -m gemtally.llm``."""

from gemtally.llm.cli import main

if __name__ == "__main__":
    main()
