import sys

from claimhouse.cli import main

sys.exit(main())
