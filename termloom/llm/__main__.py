import sys

from termloom.llm.cli import main

sys.exit(main())
