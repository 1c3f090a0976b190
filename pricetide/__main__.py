import sys

from pricetide.cli import main

sys.exit(main())
