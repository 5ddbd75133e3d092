from horma.cli import main

main()
