import sys

from churnlens.cli import main

sys.exit(main())
